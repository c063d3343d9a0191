"""How much is spent: typical and high amounts per shop and mall, and days out of the ordinary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, ReportSettings
from ..operators.dimensions import shop_sites
from ..operators.sales import AMT, COPY_KEY, TX, exclude_frozen, positive
from ..sources import LoyaltyTables

#: Of a summary's values, at most 1 in 150 or so is off its place; summaries of fewer amounts than this are exact.
SUMMARY_SIZE = 512


def _distinct_counted(tables: LoyaltyTables) -> DataFrame:
    """Counted sales with a time, copies once."""
    return exclude_frozen(positive(tables.purchase).where(F.col(TX).isNotNull()).select(*COPY_KEY).distinct(), tables.members)


def spend_summaries(tables: LoyaltyTables) -> DataFrame:
    """Per shop and month: a summary of the counted sales' amounts from which any share's limit can be read.

    Summaries of several shops or months merge into one of all their sales, as good as a fresh one.
    """
    amounts = _distinct_counted(tables).where(F.col(AMT).isNotNull())
    return amounts.groupBy("shop_id", F.trunc(TX, "month").alias("sale_month")).agg(
        F.kll_sketch_agg_bigint((F.col(AMT) * 100).cast("bigint"), SUMMARY_SIZE).alias("summary"))


def spend_quantiles(summaries: DataFrame, tables: LoyaltyTables, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Median and top-tenth spend per shop and mall, by month and (no month) overall, from stored summaries.

    Both are amounts that were paid. Only shops that belong to a site count.
    """
    sites = tables.bounded(shop_sites(tables.dimension("shop"), tables.dimension("mall"), settings.non_shop_ids), "shop")
    places = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), F.col(f"{level}_id").alias("place_id")) for level in ("shop", "mall")]))
    merged = (summaries.join(sites, "shop_id").select(places.alias("place"), "sale_month", "summary")
              .select("place.*", F.explode(F.array("sale_month", F.lit(None).cast("date"))).alias("sale_month"), "summary")
              .groupBy("level", "place_id", "sale_month").agg(F.kll_merge_agg_bigint("summary", SUMMARY_SIZE).alias("summary")))
    spend = lambda share, name: (F.kll_sketch_get_quantile_bigint("summary", F.lit(share)).cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias(name)
    return merged.select("level", "place_id", "sale_month", F.kll_sketch_get_n_bigint("summary").alias("sales"),
                         spend(0.5, "median_spend"), spend(0.9, "top_tenth_spend"))


def unusual_shop_days(tables: LoyaltyTables, weeks: int = 8, factor: int = 3) -> DataFrame:
    """Days on which a shop sold at least ``factor`` times as much, or as little, as is usual for the weekday.

    Usual is the median of the same weekday in the ``weeks`` weeks before, days without sales included. A
    shop is judged once it has that many weeks behind it, up to the last day on which any shop sold.
    """
    daily = _distinct_counted(tables).groupBy("shop_id", F.to_date(TX).alias("sale_date")).agg(
        F.coalesce(F.sum(AMT), F.lit(0)).cast("decimal(28,2)").alias("amount"))
    last = daily.agg(F.max("sale_date").alias("last_day"))  # one row
    days = (daily.groupBy("shop_id").agg(F.min("sale_date").alias("first_day")).join(F.broadcast(last))
            .select("shop_id", F.explode(F.sequence("first_day", "last_day")).alias("sale_date")))
    filled = days.join(daily, ["shop_id", "sale_date"], "left").fillna(0, ["amount"])
    before = Window.partitionBy("shop_id", F.dayofweek("sale_date")).orderBy("sale_date").rowsBetween(-weeks, -1)
    past = filled.withColumn("past", F.sort_array(F.collect_list("amount").over(before))).where(F.size("past") == weeks)
    usual = ((F.col("past")[(weeks - 1) // 2] + F.col("past")[weeks // 2]) / 2).cast("decimal(28,3)")
    amount, usual_amount = F.col("amount"), F.col("usual_amount")
    direction = F.when(amount >= usual_amount * factor, "high").when(amount * factor <= usual_amount, "low")
    return (past.withColumn("usual_amount", usual).where(usual_amount > 0).withColumn("direction", direction)
            .where(F.col("direction").isNotNull()).select("shop_id", "sale_date", "amount", "usual_amount", "direction"))
