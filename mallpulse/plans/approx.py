"""Approximate distinct buyers for dashboards over long periods.

Exact distinct counts need every ``(group, member)`` pair to meet in one task. These variants
use Spark's HLL sketches (``hll_sketch_agg``, from Apache DataSketches): each task builds one
sketch per group and only the sketches are shuffled, so the cost no longer grows with the
number of distinct buyers. Small sets are kept as lists of hash coupons and counted exactly;
large ones are estimated with a relative standard error of about 0.8% at ``lgConfigK = 14``,
well inside 5%. An empty set gives exactly 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, ReportSettings
from ..operators.sales import correction_condition, frozen_ids_for, in_range, positive
from ..sources import LoyaltyTables
from .mall_sales import keep_if_any_sale, report_shops

# Log2 of the number of sketch buckets.
SKETCH_LG_K = 14


def _approx(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K)), F.lit(0)).cast("bigint")


def _frozen_ids(tables: LoyaltyTables, rows: DataFrame) -> DataFrame:
    """Frozen ids for ``rows``: broadcast when the member table is small, key-first otherwise."""
    small = tables.is_small("loyalty_member")
    return frozen_ids_for(rows, tables.members if small else tables.loyalty_member, small)


def approx_mall_buyers(tables: LoyaltyTables, end: dt.date, days: int = 7,
                       settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Mall report rows with approximate window and all-time buyers and exact spend and count."""
    start = end - dt.timedelta(days=days)
    tx = F.col("transaction_datetime")
    history = positive(tables.purchase).where(in_range(tx, None, end))
    rows = history.join(_frozen_ids(tables, history), "member_id", "left_anti")
    rows = rows.join(report_shops(tables, settings), "shop_id", "inner")
    in_window = in_range(tx, start, end)
    per_mall = rows.groupBy("mall_name").agg(
        _approx(F.when(in_window, F.col("member_id"))).alias("n_uniq_member_approx"),
        _approx("member_id").alias("cum_unique_purchaser_approx"),
        F.count(F.when(in_window, 1)).cast("bigint").alias("n_transaction"),
        F.sum(F.when(in_window, F.col("sales_settlement_amount"))).cast("decimal(28,2)").alias("total_purchase"))
    # The report exists only for a week with sales.
    return (keep_if_any_sale(per_mall)
            .select(F.coalesce("mall_name", F.lit("0")).alias("mall_name"),
                    "n_uniq_member_approx", "cum_unique_purchaser_approx", "n_transaction",
                    F.coalesce("total_purchase", F.lit(0).cast("decimal(28,2)")).alias("total_purchase")))


def approx_cumulative_purchasers(tables: LoyaltyTables, end: dt.date,
                                 settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per mall name with counted sales before ``end``: approximate distinct buyers."""
    tx = F.col("transaction_datetime")
    history = positive(tables.purchase).where(in_range(tx, None, end))
    rows = history.join(_frozen_ids(tables, history), "member_id", "left_anti")
    rows = rows.join(report_shops(tables, settings), "shop_id", "inner")
    return rows.groupBy("mall_name").agg(_approx("member_id").alias("cum_unique_purchaser_approx"))


def approx_tenant_buyers(tables: LoyaltyTables, end: dt.date, days: int = 7,
                         settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per shop: approximate buyers before, in and up to the end of the period.

    Repeated rows do not change a set of buyers, so no de-duplication is needed here.
    """
    start = end - dt.timedelta(days=days)
    tx = F.col("transaction_datetime")
    corr = correction_condition(settings.corrections)
    rows = positive(tables.purchase).where(in_range(tx, None, end) | corr)
    flags = _frozen_ids(tables, rows).withColumn("frozen", F.lit(True))
    flagged = rows.join(flags, "member_id", "left")
    frozen = F.coalesce(F.col("frozen"), F.lit(False))
    cur = ~frozen & in_range(tx, start, end)
    last = (~frozen & in_range(tx, None, start)) | (frozen & corr)
    cum = (~frozen & in_range(tx, None, end)) | (frozen & corr)
    per_shop = flagged.groupBy("shop_id").agg(
        _approx(F.when(last, F.col("member_id"))).alias("last_b"),
        _approx(F.when(cur, F.col("member_id"))).alias("cur_b"),
        _approx(F.when(cum, F.col("member_id"))).alias("cum_b"),
        F.count(F.when(last, 1)).alias("last_n"),
        F.count(F.when(cur, 1)).alias("cur_n"),
        F.count(F.when(cum, 1)).alias("cum_n"))

    def present(n: str, b: str) -> Column:
        return F.when(F.col(n) > 0, F.col(b)).cast("bigint")

    return (per_shop.where((F.col("last_n") > 0) | (F.col("cur_n") > 0) | (F.col("cum_n") > 0))
            .select("shop_id", present("last_n", "last_b").alias("last_buyers_approx"),
                    present("cur_n", "cur_b").alias("current_buyers_approx"),
                    present("cum_n", "cum_b").alias("cum_buyers_approx")))
