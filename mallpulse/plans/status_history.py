"""Sales counted by what a member's status was when they bought.

The member table only tells today's status, so a freeze takes a member's sales out of every earlier
report as well. Snapshots of the table, taken up one by one, give the periods in which each status held.
The store keeps ended periods, written once, and the newest snapshot's open ones; a new snapshot is
compared with those alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sales import AMT, COPY_KEY, TX, positive
from ..sources.report_store import read_if_exists

PERIOD = "member_id bigint, status int, since date"


def compared(before: DataFrame, now: DataFrame) -> DataFrame:
    """Every member of either snapshot with both statuses.

    Both sides hold all members, so a broadcast would take them through the driver at every snapshot.
    """
    return before.join(now.hint("merge"), "member_id", "full_outer")


def take_snapshot(spark: SparkSession, store: str, member: DataFrame, day: dt.date) -> None:
    """Add the statuses of ``member`` as of ``day`` to the store; taking a day's snapshot again replaces it.

    Snapshots come in order of their days. A member who is missing from one has no status from then on.
    """
    taken = read_if_exists(spark, f"{store}/open", f"{PERIOD}, taken date")
    newest = taken.agg(F.max("taken"), F.max(F.when(F.col("taken") < F.lit(day), F.col("taken")))).first() if taken else (None, None)
    if newest[0] and newest[0] > day:
        raise ValueError(f"the store already has a snapshot of {newest[0]}")
    now = member.select("member_id", "status")
    if newest[1] is None:  # the first snapshot also stands for the time before it
        still = now.withColumn("since", F.lit(None).cast("date"))
    else:
        before = taken.where(F.col("taken") == F.lit(newest[1])).select("member_id", F.col("status").alias("old_status"), "since", F.lit(True).alias("known"))
        both = compared(before, now)
        same = F.col("known").isNotNull() & F.col("status").eqNullSafe(F.col("old_status"))
        (both.where(~same & F.col("known")).select("member_id", F.col("old_status").alias("status"), "since")
         .write.mode("overwrite").parquet(f"{store}/ended/until={day}"))
        still = both.select("member_id", "status", F.when(same, F.col("since")).otherwise(F.lit(day)).alias("since"))
    still.write.mode("overwrite").parquet(f"{store}/open/taken={day}")


def status_periods(spark: SparkSession, store: str) -> DataFrame:
    """Each member's statuses with the first day on which they held and the first on which they no longer did.

    No first day: from the beginning. No last one: to this day.
    """
    taken = read_if_exists(spark, f"{store}/open", f"{PERIOD}, taken date")
    if taken is None:
        return spark.createDataFrame([], f"{PERIOD}, until date")
    newest = taken.agg(F.max("taken")).first()[0]
    still = taken.where(F.col("taken") == F.lit(newest)).drop("taken").withColumn("until", F.lit(None).cast("date"))
    ended = read_if_exists(spark, f"{store}/ended", f"{PERIOD}, until date")
    return still if ended is None else ended.where(F.col("until") <= F.lit(newest)).unionByName(still)


def sales_by_status_then(purchase: DataFrame, periods: DataFrame) -> DataFrame:
    """Per shop and month: buyers, spend and transactions of members who were not frozen on the day of sale.

    Copies of a sales row count once. Sales without a card or by members in no snapshot count.
    """
    sales = positive(purchase).where(F.col(TX).isNotNull()).select(*COPY_KEY).distinct()
    # A day's sales of a member at a shop share their fate, so they are added up before they meet the periods.
    daily = sales.groupBy("shop_id", "member_id", F.to_date(TX).alias("day")).agg(F.count(F.lit(1)).alias("n"), F.sum(AMT).alias("amt"))
    frozen = periods.where("status is not null and status != 0").select(F.col("member_id").alias("frozen_id"), "since", "until")
    then = ((F.col("member_id") == F.col("frozen_id")) & (F.col("since").isNull() | (F.col("since") <= F.col("day")))
            & (F.col("until").isNull() | (F.col("day") < F.col("until"))))
    counted = (daily.join(frozen, then, "left_anti").groupBy("shop_id", F.trunc("day", "month").alias("sale_month"), "member_id")
               .agg(F.sum("n").alias("n"), F.sum("amt").alias("amt")))
    return counted.groupBy("shop_id", "sale_month").agg(
        F.count("member_id").alias("buyers"), F.coalesce(F.sum("amt"), F.lit(0)).cast("decimal(28,2)").alias("amount"), F.sum("n").alias("transactions"))
