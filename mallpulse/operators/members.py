"""Member-level building blocks: frozen accounts, readable sign-up times and channel codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parse_signup_time


def frozen_members(member: DataFrame) -> DataFrame:
    """Ids of members whose account is frozen now (status not NULL and not 0).

    The current status applies to all history: a frozen member's sales never count.
    """
    return member.where(F.col("status").isNotNull() & (F.col("status") != 0)).select("member_id")


def with_signup_time(member: DataFrame) -> DataFrame:
    """Members with ``signup_time``, the sign-up text read as a wall-clock time (or NULL)."""
    return member.withColumn("signup_time", parse_signup_time("created_datetime"))


def timed_members(member: DataFrame) -> DataFrame:
    """Members whose sign-up text gives a time, with ``created_datetime`` as that timestamp."""
    return (with_signup_time(member)
            .where(F.col("signup_time").isNotNull())
            .select("member_id", "member_source",
                    F.col("signup_time").alias("created_datetime"), "status"))


def signup_time_quarantine(member: DataFrame) -> DataFrame:
    """Members whose sign-up time is missing or unreadable, with the raw text unchanged.

    Together with :func:`timed_members` this covers every member exactly once.
    """
    return (with_signup_time(member)
            .where(F.col("signup_time").isNull())
            .select("member_id", "member_source", "created_datetime"))


def member_sources(member: DataFrame) -> DataFrame:
    """Distinct sign-up codes as stored (blanks and case significant, NULL its own code)."""
    return (member.groupBy("member_source")
            .agg(F.count(F.lit(1)).alias("members"))
            .select("member_source", "members"))
