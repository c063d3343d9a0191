"""Member growth report: daily new members and all-time member totals per sign-up channel.

One row per day of the window ``[end - days, end)``; for each reported channel
``<prefix>_member`` counts that day's sign-ups and ``<prefix>_cum`` all sign-ups up to and
including that day. Frozen members count; members without a readable sign-up time do not.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, ReportSettings
from ..operators.growth import code_table, daily_growth, date_spine, growth_backfill, pivot_channels
from ..operators.members import with_signup_time
from ..operators.sales import eligible_sales
from ..sources import LoyaltyTables


def member_growth_report(tables: LoyaltyTables, end: dt.date, days: int = 7,
                         settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    series = daily_growth(with_signup_time(tables.loyalty_member), end, days, settings.channel_codes)
    return pivot_channels(series, settings.channels)


def member_growth_backfill(tables: LoyaltyTables, ends: Sequence[dt.date], days: int = 7,
                           settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The growth report for every end of a tiling series, with ``end_date`` in front."""
    series = growth_backfill(with_signup_time(tables.loyalty_member), ends, days, settings.channel_codes)
    return pivot_channels(series, settings.channels, keys=("end_date", "mydate"))


def channel_conversion(tables: LoyaltyTables, end: dt.date, days: int = 7,
                       settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per reported channel and window day: new members, and how many of them made a counted
    purchase between signing up and the end of the window.

    The window's counted sales are first reduced to each member's last purchase time (map-side,
    so a card used for many sales becomes one row per task), then matched to the new members.
    """
    start = end - dt.timedelta(days=days)
    codes = list(settings.channel_codes)
    members = with_signup_time(tables.loyalty_member)
    day = F.to_date("signup_time")
    new = (members.where(F.col("member_source").isin(codes) & (day >= F.lit(start)) & (day < F.lit(end)))
           .select("member_id", "member_source", "signup_time", day.alias("mydate")))
    last_purchase = (eligible_sales(tables.purchase, tables.members, start, end)
                     .where(F.col("member_id").isNotNull())
                     .groupBy("member_id").agg(F.max("transaction_datetime").alias("last_t")))
    flagged = new.join(last_purchase, "member_id", "left")
    per_day = flagged.groupBy("member_source", "mydate").agg(
        F.count(F.lit(1)).alias("new_members"),
        F.count(F.when(F.col("last_t") >= F.col("signup_time"), 1)).alias("buying_members"))
    calendar = date_spine(code_table(tables.spark, codes), F.lit(start), F.lit(end - dt.timedelta(days=1)))
    return (calendar.join(per_day, ["member_source", "mydate"], "left")
            .select("member_source", "mydate",
                    F.coalesce("new_members", F.lit(0)).cast("bigint").alias("new_members"),
                    F.coalesce("buying_members", F.lit(0)).cast("bigint").alias("buying_members")))
