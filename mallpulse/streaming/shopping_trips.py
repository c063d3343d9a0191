"""Which purchases belong to one visit, kept current as sales arrive.

The store keeps every counted sale once. Trips are cut from it when it is read, so a sale that arrives days
late extends or joins the trips it belongs to, in whatever order sales come.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, ReportSettings
from ..operators.sales import AMT, COPY_KEY, TX, exclude_frozen, positive
from ..sources import LoyaltyTables
from .incremental import COMPACT_EVERY, Partials, read_partials, run_incremental, source_stream, state_dir

SALES_PARTIAL = Partials("sales_id bigint, created_datetime timestamp_ntz, shop_id bigint, member_id bigint, transaction_datetime timestamp_ntz, "
                         "sales_settlement_amount decimal(18,2), copies bigint", COPY_KEY, ("copies",))

#: The longest pause within a trip.
GAP = dt.timedelta(hours=3)


def cut_trips(sales: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Trips of the given sales: a member's purchases with no pause longer than ``gap`` between them.

    Pauses are found within days first. Only each day's first and last times are then compared across
    days, so a card that buys all day long is never sorted as a whole.
    """
    pause = F.lit(gap)
    in_day = Window.partitionBy("member_id", "day").orderBy(TX)
    upto = in_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = sales.withColumn("day", F.to_date(TX)).withColumn("previous", F.lag(TX).over(in_day))
    rows = rows.withColumn("later_start", F.max(F.when(F.col(TX) - F.col("previous") > pause, F.col(TX))).over(upto))

    across = Window.partitionBy("member_id").orderBy("day")
    days = rows.groupBy("member_id", "day").agg(F.min(TX).alias("first"), F.max(TX).alias("last"), F.max("later_start").alias("later"))
    last_before = F.lag("last").over(across)
    days = days.withColumn("own_start", F.when(last_before.isNull() | (F.col("first") - last_before > pause), F.col("first")))
    carried = F.last(F.coalesce("later", "own_start"), ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("member_id", "day", F.coalesce("own_start", carried).alias("day_start"))

    trips = rows.join(days, ["member_id", "day"]).withColumn("trip_start", F.coalesce("later_start", "day_start"))
    per_shop = trips.groupBy("member_id", "trip_start", "shop_id").agg(F.max(TX).alias("last"), F.count(F.lit(1)).alias("n"), F.sum(AMT).alias("amt"))
    return per_shop.groupBy("member_id", "trip_start").agg(
        F.max("last").alias("trip_end"), F.count("shop_id").alias("shops"), F.sum("n").alias("transactions"),
        F.coalesce(F.sum("amt"), F.lit(0)).cast("decimal(28,2)").alias("amount"))


def shopping_trips(spark: SparkSession, tables_dir: str, gap: dt.timedelta = GAP, settings: ReportSettings = DEFAULT_SETTINGS,
                   files_per_batch: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Take up newly arrived sales and return all trips of members who are not frozen now."""
    state = state_dir(spark, "shopping_trips", tables_dir, "purchase")

    def partial(batch: DataFrame, _batch_id: int) -> DataFrame:
        rows = positive(batch).where(F.col(TX).isNotNull() & F.col("member_id").isNotNull() & ~F.col("shop_id").isin(list(settings.non_shop_ids)))
        return rows.groupBy(*COPY_KEY).agg(F.count(F.lit(1)).alias("copies"))

    run_incremental(source_stream(spark, tables_dir, "purchase", files_per_batch), partial, state, SALES_PARTIAL, compact_every=compact_every)
    sales = SALES_PARTIAL.fold(read_partials(spark, state, SALES_PARTIAL))
    return cut_trips(exclude_frozen(sales, LoyaltyTables.from_folder(spark, tables_dir).members), gap)
