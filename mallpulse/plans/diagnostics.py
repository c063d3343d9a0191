"""Data checks around the reports: rows the reports silently drop, merge or double-count.

Each check returns the offending rows or groups as a DataFrame, so a data team can follow
them up with the systems that deliver the data. None of them changes a report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, ReportSettings
from ..functions import parse_signup_time
from ..operators.coupons import coupon_split, redeemed_sales_ids, without_coupon_sales
from ..operators.sales import (eligible_sales, exclude_frozen, frozen_member_sales, in_range, positive,
                               wall_clock, window_sales_at_shops)
from ..sources import PURCHASE_COLUMNS, LoyaltyTables
from .mall_sales import report_shops
from .tenant import tenant_directory


def _key_flags(df: DataFrame, keys: DataFrame, key: str, flag: str, unique: bool = False) -> DataFrame:
    """Left join of ``df`` with the ``key`` values of ``keys``; ``flag`` is true on a match.

    ``unique`` says the key is already unique in ``keys``, which saves a distinct.
    """
    found = keys.select(key)
    if not unique:
        found = found.distinct()
    found = found.withColumn(flag, F.lit(True))
    return df.join(found, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _unknown_keys(df: DataFrame, known: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct non-NULL ``key`` values of ``df`` that ``known`` lacks, with ``flag = true``.

    The distinct step is reduced map-side, so a key held by a third of all rows costs one row
    per task; the result is usually small enough for a broadcast join at run time.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.join(known.select(key), key, "left_anti").withColumn(flag, F.lit(True))


def orphan_sales(tables: LoyaltyTables) -> DataFrame:
    """Sales rows whose shop is unknown, or whose card (if any) is unknown; repeats kept.

    Unknown shops and cards are found among the distinct keys first; the sales rows are then
    matched against those two small sets, so no sales row is shuffled by member.
    """
    sales = tables.purchase.select("sales_id", "shop_id", "member_id", "transaction_datetime")
    bad_shops = _unknown_keys(sales, tables.dimension("shop"), "shop_id", "unknown_shop")
    bad_members = _unknown_keys(sales, tables.loyalty_member, "member_id", "unknown_member")
    flagged = sales.join(bad_shops, "shop_id", "left").join(bad_members, "member_id", "left")
    unknown_shop = F.coalesce(F.col("unknown_shop"), F.lit(False))
    unknown_member = F.coalesce(F.col("unknown_member"), F.lit(False))
    return (flagged.where(unknown_shop | unknown_member)
            .select("sales_id", "shop_id", "member_id", "transaction_datetime",
                    unknown_shop.alias("unknown_shop"), unknown_member.alias("unknown_member")))


def duplicate_sales_rows(tables: LoyaltyTables) -> DataFrame:
    """Whole sales rows delivered more than once, with the number of copies."""
    groups = tables.purchase.groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (groups.where(F.col("copies") > 1)
            .select("sales_id", "created_datetime", F.col("copies").cast("bigint").alias("copies")))


def conflicting_sales_ids(tables: LoyaltyTables) -> DataFrame:
    """Sales ids with several distinct versions, and when the first and last arrived."""
    versions = tables.purchase.select(*PURCHASE_COLUMNS).distinct()
    per_id = versions.groupBy("sales_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("created_datetime").alias("first_created"),
        F.max("created_datetime").alias("last_created"))
    return (per_id.where(F.col("versions") >= 2)
            .select("sales_id", F.col("versions").cast("bigint").alias("versions"),
                    "first_created", "last_created"))


def orphan_point_issues(tables: LoyaltyTables) -> DataFrame:
    """Point rows credited against a sales id that no sales row has."""
    known = tables.purchase.select("sales_id").distinct()
    orphans = tables.point_issue.join(known, "sales_id", "left_anti")
    return orphans.groupBy("sales_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("point_rows"),
        F.sum("point").cast("bigint").alias("total_points"))


def unmapped_contract_types(tables: LoyaltyTables, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Active leases whose type code has no label, with the number of units mapped to them."""
    codes = list(settings.contract_labels)
    leases = tables.dimension("contract").where(
        (F.col("status") == 0) & (F.col("contract_type").isNull() | ~F.col("contract_type").isin(codes)))
    units = (tables.dimension("contract_shop_mapping").groupBy("contract_id")
             .agg(F.count_distinct("shop_id").alias("mapped_shops")))
    return (leases.join(units, "contract_id", "left")
            .select("contract_id", "contract_type",
                    F.coalesce("mapped_shops", F.lit(0)).cast("bigint").alias("mapped_shops")))


def multi_contract_shops(tables: LoyaltyTables, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Shops listed more than once in the tenant report, with their active lease count."""
    rows = tenant_directory(tables, settings)
    per_shop = rows.groupBy("shop_id").agg(F.count(F.lit(1)).alias("tenant_rows"),
                                           F.count_distinct("contract_id").alias("contracts"))
    return (per_shop.where(F.col("tenant_rows") >= 2)
            .select("shop_id", F.col("tenant_rows").cast("bigint").alias("tenant_rows"),
                    F.col("contracts").cast("bigint").alias("contracts")))


def mall_name_collisions(tables: LoyaltyTables) -> DataFrame:
    """Site names held by several site rows, whose mall figures therefore merge."""
    groups = tables.dimension("mall").groupBy(F.col("name_sc").alias("mall_name")).agg(
        F.count(F.lit(1)).alias("n_malls"),
        F.count(F.when(F.col("is_mall") == 1, 1)).alias("real_malls"))
    return (groups.where(F.col("n_malls") >= 2)
            .select("mall_name", F.col("n_malls").cast("bigint").alias("n_malls"),
                    F.col("real_malls").cast("bigint").alias("real_malls")))


def tenant_report_absent_shops(tables: LoyaltyTables, end: dt.date,
                               settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Shops with counted sales before ``end`` that the tenant report leaves out, and why."""
    counted = (positive(tables.purchase).where(in_range(F.col("transaction_datetime"), None, end))
               .groupBy("shop_id", "member_id").agg(F.count(F.lit(1)).alias("n")))
    per_shop = exclude_frozen(counted, tables.members).groupBy("shop_id").agg(F.sum("n").alias("sales"))
    listed = tenant_directory(tables, settings).select("shop_id").distinct()
    shops = tables.dimension("shop").where(~F.col("shop_id").isin(list(settings.non_shop_ids)))
    categories = tables.dimension("shop_category").select("category_id", F.lit(True).alias("has_category"))
    malls = tables.dimension("mall").select("mall_id", (F.col("is_mall") == 1).alias("real_mall"))
    candidates = (shops.join(per_shop, "shop_id", "inner")
                  .join(listed, "shop_id", "left_anti")
                  .join(categories, "category_id", "left")
                  .join(malls, "mall_id", "left"))
    reason = (F.when(F.col("has_category").isNull(), F.lit("no_category"))
              .when(~F.coalesce(F.col("real_mall"), F.lit(False)), F.lit("not_real_mall"))
              .otherwise(F.lit("no_active_contract")))
    return candidates.select("shop_id", reason.alias("reason"), F.col("sales").cast("bigint").alias("sales"))


def late_arriving_sales(tables: LoyaltyTables, end: dt.date, days: int = 7,
                        run_time: dt.datetime | None = None) -> DataFrame:
    """Per shop: window sales that reached the database at or after the report's run time."""
    start = end - dt.timedelta(days=days)
    if run_time is None:
        run_time = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    rows = tables.purchase.where(in_range(F.col("transaction_datetime"), start, end)
                                 & (F.col("created_datetime") >= wall_clock(run_time)))
    return rows.groupBy("shop_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("late_rows"),
        F.sum("sales_settlement_amount").cast("decimal(28,2)").alias("late_settlement"),
        F.max("created_datetime").alias("last_arrival"))


def window_duplicate_sales(tables: LoyaltyTables, end: dt.date, days: int = 7) -> DataFrame:
    """Per shop: extra copies of repeated counted rows in the window, and their spend."""
    start = end - dt.timedelta(days=days)
    rows = eligible_sales(tables.purchase, tables.members, start, end)
    groups = (rows.groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") >= 2))
    extra = F.col("copies") - 1
    return groups.groupBy("shop_id").agg(
        F.sum(extra).cast("bigint").alias("extra_rows"),
        F.coalesce(F.sum(F.col("sales_settlement_amount") * extra), F.lit(0)).cast("decimal(28,2)")
        .alias("extra_amount"))


def orphan_coupon_redemptions(tables: LoyaltyTables) -> DataFrame:
    """Coupons redeemed against a sales id that no sales row has."""
    known = tables.purchase.select(F.col("sales_id").alias("redeem_sales_id")).distinct()
    redeemed = tables.coupon.where(F.col("redeem_sales_id").isNotNull())
    return (redeemed.join(known, "redeem_sales_id", "left_anti")
            .select("coupon_id", "redeem_sales_id", "coupon_redeem_datetime"))


def frozen_sales_by_mall(tables: LoyaltyTables, end: dt.date, days: int = 7,
                         settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per mall name: what the freeze removes from the window (positive sales of frozen members)."""
    start = end - dt.timedelta(days=days)
    return frozen_member_sales(tables.purchase, tables.members, report_shops(tables, settings), start, end)


def sales_without_coupons(tables: LoyaltyTables, end: dt.date, days: int = 7,
                          settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The window's counted mall sales minus those carrying a coupon redeemed in the window."""
    start = end - dt.timedelta(days=days)
    sales = window_sales_at_shops(tables.purchase, tables.members, report_shops(tables, settings), start, end)
    return without_coupon_sales(sales, redeemed_sales_ids(tables.coupon, start, end)).select(
        *PURCHASE_COLUMNS, "mall_name")


def coupon_sales_share(tables: LoyaltyTables, end: dt.date, days: int = 7,
                       settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per mall name: window sales with a coupon redeemed in the window, and the rest."""
    start = end - dt.timedelta(days=days)
    sales = window_sales_at_shops(tables.purchase, tables.members, report_shops(tables, settings), start, end)
    return coupon_split(sales, redeemed_sales_ids(tables.coupon, start, end))


def unattached_point_issues(tables: LoyaltyTables, end: dt.date, days: int = 7,
                            settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per issue type: window points whose sales id matches no counted window sale."""
    start = end - dt.timedelta(days=days)
    window_points = exclude_frozen(
        tables.point_issue.where(in_range(F.col("created_datetime"), start, end)), tables.members)
    counted = (window_sales_at_shops(tables.purchase, tables.members, report_shops(tables, settings), start, end)
               .select("sales_id").distinct())
    loose = window_points.join(counted, "sales_id", "left_anti")
    return loose.groupBy("issue_type").agg(F.count(F.lit(1)).cast("bigint").alias("point_rows"),
                                           F.sum("point").cast("bigint").alias("points"))


def _stack(table: str, counts: DataFrame, checks: list[str]) -> DataFrame:
    """Turn a one-row DataFrame of counts into ``(table_name, check, failed_rows)`` rows."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in checks)
    return counts.selectExpr(f"'{table}' AS table_name",
                             f"stack({len(checks)}, {pairs}) AS (check, failed_rows)").select(
        "table_name", "check", F.col("failed_rows").cast("bigint").alias("failed_rows"))


def _repeated_rows(df: DataFrame) -> DataFrame:
    """One row: rows minus distinct whole rows, as ``repeated_row``."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_row"))


def input_quality_checks(tables: LoyaltyTables, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per table and check, the number of rows breaking what the reports rely on."""
    purchase = tables.purchase
    # Two passes over the sales: one counts rows per shop and member, one per delivery. The joins
    # with shops, members and points then see one row per key instead of every sales row.
    per_pair = purchase.groupBy("shop_id", "member_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("invoice_original_amount").isNull()
                       | (F.col("invoice_original_amount") <= 0), 1)).alias("non_positive"),
        F.count(F.when(F.col("transaction_datetime").isNull(), 1)).alias("untimed"))
    pairs = _key_flags(_key_flags(per_pair, tables.dimension("shop"), "shop_id", "known_shop", unique=True),
                       tables.loyalty_member, "member_id", "known_member", unique=True)

    def rows_where(condition) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    purchase_counts = pairs.agg(
        rows_where(~F.col("known_shop")).alias("unknown_shop"),
        rows_where(F.col("member_id").isNotNull() & ~F.col("known_member")).alias("unknown_member"),
        rows_where(F.col("member_id").isNull()).alias("no_member"),
        F.coalesce(F.sum("non_positive"), F.lit(0)).alias("non_positive_invoice"),
        F.coalesce(F.sum("untimed"), F.lit(0)).alias("no_time"))

    # Rows that agree on sales id and arrival time are copies of one delivery.
    deliveries = purchase.groupBy("sales_id", "created_datetime").agg(F.count(F.lit(1)).alias("rows"))
    credited = tables.point_issue.groupBy("sales_id").agg(F.count(F.lit(1)).alias("point_rows"))
    per_sale = deliveries.groupBy("sales_id").agg(F.sum(F.col("rows") - 1).alias("extra")).join(credited, "sales_id", "full")
    sale_counts = per_sale.agg(
        F.coalesce(F.sum("extra"), F.lit(0)).alias("repeated_row"),
        F.coalesce(F.sum(F.when(F.col("extra").isNull(), F.col("point_rows"))), F.lit(0)).alias("unknown_sale"))
    sale_counts = sale_counts.selectExpr("stack(2, 'purchase', 'repeated_row', repeated_row, 'point_issue', 'unknown_sale', unknown_sale)"
                                         " AS (table_name, check, failed_rows)")

    codes = list(settings.channel_codes)
    member_table_counts = tables.loyalty_member.agg(
        F.count(F.when(parse_signup_time("created_datetime").isNull(), 1)).alias("bad_signup_time"),
        F.count(F.when(F.col("member_source").isNull() | ~F.col("member_source").isin(codes), 1))
        .alias("unlisted_source"))

    shops = _key_flags(_key_flags(tables.dimension("shop"), tables.dimension("mall"), "mall_id", "known_mall"),
                       tables.dimension("shop_category"), "category_id", "known_category")
    shop_table_counts = shops.agg(F.count(F.when(~F.col("known_mall"), 1)).alias("unknown_mall"),
                                  F.count(F.when(~F.col("known_category"), 1)).alias("unknown_category"))

    mapping = tables.dimension("contract_shop_mapping")
    mapped = _key_flags(_key_flags(mapping, tables.dimension("shop"), "shop_id", "known_shop"),
                        tables.dimension("contract"), "contract_id", "known_contract")
    mapping_counts = mapped.agg(F.count(F.when(~F.col("known_shop"), 1)).alias("unknown_shop"),
                                F.count(F.when(~F.col("known_contract"), 1)).alias("unknown_contract"))

    labels = list(settings.contract_labels)
    contract_counts = tables.dimension("contract").agg(
        F.count(F.when(F.col("contract_type").isNull() | ~F.col("contract_type").isin(labels), 1))
        .alias("unmapped_type"))

    parts = [
        sale_counts.withColumn("failed_rows", F.col("failed_rows").cast("bigint")),
        _stack("purchase", purchase_counts, ["unknown_shop", "unknown_member", "no_member", "non_positive_invoice", "no_time"]),
        _stack("point_issue", _repeated_rows(tables.point_issue), ["repeated_row"]),
        _stack("loyalty_member", member_table_counts, ["bad_signup_time", "unlisted_source"]),
        _stack("shop", shop_table_counts, ["unknown_mall", "unknown_category"]),
        _stack("contract_shop_mapping", _repeated_rows(mapping), ["repeated_row"]),
        _stack("contract_shop_mapping", mapping_counts, ["unknown_shop", "unknown_contract"]),
        _stack("contract", contract_counts, ["unmapped_type"]),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
