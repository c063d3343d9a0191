"""Daily sign-up series: counts per channel and day, zero-filled, with all-time running totals.

The plan reads the member table once for every channel. Sign-ups before the first reported
day are counted into a single opening bucket the day before, so each channel's running total
is taken over ``days + 1`` rows however long the history is. A calendar built from the channel
list (or from the codes present) makes every channel and day appear, even without sign-ups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ONE_DAY = dt.timedelta(days=1)


def date_spine(df: DataFrame, lo: F.Column, hi: F.Column, name: str = "mydate") -> DataFrame:
    """Each row of ``df`` repeated once per day from ``lo`` to ``hi``, both included."""
    return df.withColumn(name, F.explode(F.sequence(lo, hi)))


def code_table(spark: SparkSession, codes: Sequence[str | None]) -> DataFrame:
    """A one-column table of channel codes, in the given order."""
    return spark.createDataFrame([(c,) for c in codes], "member_source string")


def running_total(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all earlier rows of the same ``keys``."""
    w = (Window.partitionBy(*keys).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.sum(value).over(w))


def signup_counts(members: DataFrame, lo: dt.date, hi: dt.date,
                  codes: Sequence[str] | None = None) -> DataFrame:
    """Sign-ups per ``(member_source, mydate)`` from members with a ``signup_time`` column.

    Days before ``lo`` are folded into one opening bucket dated ``lo - 1`` and days from ``hi``
    on into one bucket dated ``hi``; members without a time form a bucket dated NULL. Keeping
    those buckets, instead of filtering rows first, lets every row's sign-up text be parsed
    exactly once.
    """
    day = F.to_date("signup_time")
    df = members
    if codes is not None:
        df = df.where(F.col("member_source").isin(list(codes)))
    # greatest and least skip NULL, so a missing time is kept NULL explicitly.
    bucket = F.when(day.isNotNull(), F.least(F.greatest(day, F.lit(lo - ONE_DAY)), F.lit(hi)))
    return (df.groupBy("member_source", bucket.alias("mydate"))
            .agg(F.count(F.lit(1)).alias("member_count")))


def dense_growth(codes: DataFrame, counts: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Zero-filled counts and running totals for every code in ``codes`` and day in ``[lo, hi)``."""
    calendar = date_spine(codes.select("member_source"), F.lit(lo - ONE_DAY), F.lit(hi - ONE_DAY))
    c = counts.alias("c")
    joined = (calendar.alias("k")
              .join(c, F.col("k.member_source").eqNullSafe(F.col("c.member_source"))
                    & (F.col("k.mydate") == F.col("c.mydate")), "left")
              .select(F.col("k.member_source").alias("member_source"),
                      F.col("k.mydate").alias("mydate"),
                      F.coalesce(F.col("c.member_count"), F.lit(0)).cast("bigint").alias("member_count")))
    totals = running_total(joined, ["member_source"], "mydate", "member_count", "cum_sum")
    return (totals.where(F.col("mydate") >= F.lit(lo))
            .select("member_source", "mydate", "member_count",
                    F.col("cum_sum").cast("bigint").alias("cum_sum")))


def daily_growth(members: DataFrame, end: dt.date, days: int, codes: Sequence[str]) -> DataFrame:
    """Per listed channel and window day: sign-ups that day (``member_count``) and all-time
    sign-ups up to that day (``cum_sum``). Channels match ``member_source`` exactly.

    ``members`` carries ``signup_time`` (NULL for members without a readable time).
    """
    lo = end - dt.timedelta(days=days)
    counts = signup_counts(members, lo, end, codes)
    return dense_growth(code_table(members.sparkSession, codes), counts, lo, end)


def growth_any_source(members: DataFrame, end: dt.date, days: int) -> DataFrame:
    """Like :func:`daily_growth` for every code held by a member with a time, NULL included.

    The codes come from the same aggregation as the counts, so the members are read once.
    """
    lo = end - dt.timedelta(days=days)
    counts = signup_counts(members, lo, end)
    codes = (counts.groupBy("member_source")
             .agg(F.count(F.when(F.col("mydate").isNotNull(), 1)).alias("timed_groups"))
             .where(F.col("timed_groups") > 0).select("member_source"))
    return dense_growth(codes, counts, lo, end)


def growth_full_history(members: DataFrame, code: str) -> DataFrame:
    """Sign-ups and running totals of one channel for every day from its first to last sign-up.

    The running total is taken over the day series of a single channel, whose length is the
    number of calendar days in the channel's history, not the number of members. Members
    without a time form a NULL day that matches no calendar day.
    """
    counts = (members.where(F.col("member_source") == F.lit(code))
              .groupBy(F.to_date("signup_time").alias("mydate"))
              .agg(F.count(F.lit(1)).alias("member_count")))
    bounds = counts.agg(F.min("mydate").alias("lo"), F.max("mydate").alias("hi"))
    spine = date_spine(bounds.where(F.col("lo").isNotNull()), F.col("lo"), F.col("hi")).select(
        F.lit(code).alias("member_source"), "mydate")
    joined = (spine.join(counts, "mydate", "left")
              .select("member_source", "mydate",
                      F.coalesce("member_count", F.lit(0)).cast("bigint").alias("member_count")))
    totals = running_total(joined, ["member_source"], "mydate", "member_count", "cum_sum")
    return totals.select("mydate", "member_count", F.col("cum_sum").cast("bigint").alias("cum_sum"))


def growth_backfill(members: DataFrame, ends: Sequence[dt.date], days: int,
                    codes: Sequence[str]) -> DataFrame:
    """:func:`daily_growth` for several tiling windows at once, with ``end_date`` in front.

    ``ends`` must step by ``days``; the windows then tile ``[ends[0] - days, ends[-1])`` and a
    single running total over that range serves every end.
    """
    ends = sorted(ends)
    for a, b in zip(ends, ends[1:]):
        if (b - a).days != days:
            raise ValueError("backfill ends must step by the period length")
    lo, hi = ends[0] - dt.timedelta(days=days), ends[-1]
    counts = signup_counts(members, lo, hi, codes)
    series = dense_growth(code_table(members.sparkSession, codes), counts, lo, hi)
    week = F.floor(F.datediff("mydate", F.lit(lo)) / F.lit(days)).cast("int")
    end_date = F.date_add(F.lit(lo), (week + 1) * F.lit(days))
    return series.select(end_date.alias("end_date"), "member_source", "mydate",
                         "member_count", "cum_sum")


def pivot_channels(series: DataFrame, channels: Sequence[tuple[str, str]],
                   keys: Sequence[str] = ("mydate",)) -> DataFrame:
    """One row per ``keys`` with ``<prefix>_member`` and ``<prefix>_cum`` per channel."""
    codes = [code for _, code in channels]
    wide = (series.groupBy(*keys)
            .pivot("member_source", codes)
            .agg(F.first("member_count").alias("member"), F.first("cum_sum").alias("cum")))
    cols = [F.col(k) for k in keys]
    for prefix, code in channels:
        cols.append(F.coalesce(F.col(f"`{code}_member`"), F.lit(0)).cast("bigint").alias(f"{prefix}_member"))
        cols.append(F.coalesce(F.col(f"`{code}_cum`"), F.lit(0)).cast("bigint").alias(f"{prefix}_cum"))
    return wide.select(*cols).orderBy(*keys)
