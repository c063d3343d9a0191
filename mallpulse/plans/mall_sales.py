"""Mall sales report: members buying, spend, transactions, average spend and points per mall
name in a period, plus all-time distinct buyers.

Sites are grouped by name as stored, so sites sharing a name merge and unnamed sites form one
group. Every site counts, whatever ``is_mall`` says, unless ``real_malls_only`` is set. When
the window holds no counted sale at all, the report is empty even if history exists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, ReportSettings
from ..functions import fill_missing, ratio
from ..operators.dimensions import shop_directory
from ..operators.points import point_issues, points_by_mall, points_per_sale
from ..operators.sales import in_range, mall_buyer_pairs, mall_measures, window_sales_at_shops
from ..sources import LoyaltyTables

REPORT_COLUMNS = {
    "mall_name": "string",
    "n_uniq_member": "bigint",
    "total_purchase": "decimal(28,2)",
    "n_transaction": "bigint",
    "avg_transaction_amount": "double",
    "total_point_issue": "bigint",
    "cum_unique_purchaser": "bigint",
}


def keep_if_any_sale(df: DataFrame, transactions: str = "n_transaction") -> DataFrame:
    """``df`` unchanged if any of its rows has transactions, else no rows.

    The test is a one-row global aggregate broadcast into a semi join on a constant, so
    neither the rows nor the decision pass through a single task.
    """
    flag = (df.agg(F.max(F.coalesce(F.col(transactions), F.lit(0))).alias("_n"))
            .where(F.col("_n") > 0).select(F.lit(1).alias("_any")))
    return df.withColumn("_any", F.lit(1)).join(F.broadcast(flag), "_any", "left_semi").drop("_any")


def report_shops(tables: LoyaltyTables, settings: ReportSettings, real_malls_only: bool = False) -> DataFrame:
    """Shops counted by the mall report with their ``mall_name``, broadcast when small."""
    shops = shop_directory(tables.dimension("shop"), tables.dimension("mall"), settings.non_shop_ids,
                           real_malls_only)
    return tables.bounded(shops, "shop", "mall")


def mall_kpis(tables: LoyaltyTables, end: dt.date, days: int = 7,
              settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per mall name with window sales: distinct buyers, spend, transactions, average spend."""
    start = end - dt.timedelta(days=days)
    week = tables.purchase.where(in_range(F.col("transaction_datetime"), start, end))
    pairs = mall_buyer_pairs(week, tables.members, report_shops(tables, settings), start, end)
    m = mall_measures(pairs).where(F.col("n_transaction").isNotNull())
    return m.select("mall_name", "n_uniq_member", "total_purchase", "n_transaction",
                    ratio("total_purchase", "n_transaction").alias("avg_transaction_amount"))


def cumulative_purchasers(tables: LoyaltyTables, end: dt.date,
                          settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per mall name: distinct non-NULL buyers of counted sales before ``end``."""
    pairs = mall_buyer_pairs(tables.purchase, tables.members, report_shops(tables, settings), end, end)
    return mall_measures(pairs).select("mall_name", "cum_unique_purchaser")


def mall_points(tables: LoyaltyTables, end: dt.date, days: int = 7,
                settings: ReportSettings = DEFAULT_SETTINGS, real_malls_only: bool = False) -> DataFrame:
    """Per mall name: points credited in the window on the window's counted sales."""
    start = end - dt.timedelta(days=days)
    shops = report_shops(tables, settings, real_malls_only)
    window_sales = window_sales_at_shops(tables.purchase, tables.members, shops, start, end)
    per_sale = points_per_sale(point_issues(tables.point_issue, tables.members, start, end))
    return points_by_mall(window_sales, per_sale)


def mall_sales_report(tables: LoyaltyTables, end: dt.date, days: int = 7,
                      settings: ReportSettings = DEFAULT_SETTINGS,
                      real_malls_only: bool = False) -> DataFrame:
    """The mall sales report for the window ``[end - days, end)``.

    One row per mall name with counted sales before ``end``; no rows when the window holds no
    counted sale. Missing figures become 0 (``'0'`` for a missing name); sorted by name.
    """
    start = end - dt.timedelta(days=days)
    shops = report_shops(tables, settings, real_malls_only)
    pairs = mall_buyer_pairs(tables.purchase, tables.members, shops, start, end)
    measures = mall_measures(pairs)
    points = mall_points(tables, end, days, settings, real_malls_only).withColumnRenamed("mall_name", "p_mall")
    joined = measures.join(points, measures.mall_name.eqNullSafe(points.p_mall), "left")
    # The report exists only for a week with sales.
    report = (keep_if_any_sale(joined)
              .select("mall_name", "n_uniq_member", "total_purchase", "n_transaction",
                      ratio("total_purchase", "n_transaction").alias("avg_transaction_amount"),
                      "total_point_issue", "cum_unique_purchaser"))
    report = fill_missing(report)
    return report.select(*[F.col(c).cast(t).alias(c) for c, t in REPORT_COLUMNS.items()]).orderBy("mall_name")
