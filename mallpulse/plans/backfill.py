"""Weekly reports for a whole history range in one job, and per-shop weekly figures.

Rebuilding a year of weekly reports one week at a time reads the full sales history once per
week. Here the history is read once: each sale gets the index ``k`` of the reporting window
holding it (``-1`` for everything before the first window), figures are aggregated per window,
and all-time figures at each end are running totals over the window index. All-time distinct
buyers are counted at the window where a buyer first appears, so their running total is exact.

Windows tile the range: ends step by the period length.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, ReportSettings
from ..functions import fill_missing, ratio
from ..operators.sales import (COPY_KEY, correction_condition, exclude_frozen, frozen_flags, in_range, positive,
                               window_sales_at_shops)
from ..sources import LoyaltyTables
from .mall_sales import REPORT_COLUMNS as MALL_COLUMNS
from .mall_sales import report_shops
from .tenant import MEASURE_COLUMNS, NAME_COLUMNS, tenant_directory

TX = "transaction_datetime"
AMT = "sales_settlement_amount"


def _check_ends(ends: Sequence[dt.date], days: int) -> list[dt.date]:
    ends = sorted(ends)
    if not ends:
        raise ValueError("no report ends given")
    for a, b in zip(ends, ends[1:]):
        if (b - a).days != days:
            raise ValueError("backfill ends must step by the period length")
    return ends


def window_index(ts: Column, lo: dt.date, days: int) -> Column:
    """Index ``k`` of the window ``[lo + k*days, lo + (k+1)*days)`` holding ``ts``; -1 before ``lo``."""
    d = F.datediff(F.to_date(ts), F.lit(lo))
    return F.when(d < 0, F.lit(-1)).otherwise(F.floor(d / F.lit(days))).cast("int")


def window_end(k: Column, lo: dt.date, days: int) -> Column:
    return F.date_add(F.lit(lo), (k + 1) * F.lit(days))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` where NULL matches NULL, keeping the left side's key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _with_first_week(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_new``: the entry is a member's first week within ``keys`` (NULL members never)."""
    first = F.min("k").over(Window.partitionBy(*keys, "member_id"))
    return entries.withColumn("is_new", F.col("member_id").isNotNull() & (F.col("k") == first))


def _carry_forward(weekly: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Repeat each weekly row for the following weeks without activity, up to week ``n - 1``.

    Adds ``k_out`` (the reported week) and ``same_week`` (``k_out == k``). Running totals taken
    over ``weekly`` before this step then hold for every repeated week, so no separate grid of
    groups and weeks is needed and the weekly aggregate is consumed once.
    """
    order = Window.partitionBy(*keys).orderBy("k")
    nxt = F.coalesce(F.lead("k").over(order), F.lit(n))
    with_next = weekly.withColumn("_next_k", nxt)
    repeated = with_next.withColumn("k_out", F.explode(F.sequence(F.col("k"), F.col("_next_k") - 1)))
    return repeated.withColumn("same_week", F.col("k_out") == F.col("k")).drop("_next_k")


def reported_in(lo: dt.date, days: int, known_after: int | None) -> Column:
    """Index of the first window whose report knows a sales row: its own one, unless the row arrived later.

    A report knows the rows that arrived before its end and ``known_after`` days; all, if that is None.
    """
    sold = window_index(F.col(TX), lo, days)
    if known_after is None:
        return sold
    return F.greatest(sold, window_index(F.col("created_datetime") - F.make_dt_interval(F.lit(known_after)), lo, days))


def mall_sales_backfill(tables: LoyaltyTables, ends: Sequence[dt.date], days: int = 7,
                        settings: ReportSettings = DEFAULT_SETTINGS, known_after: int | None = None) -> DataFrame:
    """The mall sales report for every end, with ``end_date`` in front; weeks without sales add no rows.

    With ``known_after``, each report is as it was that many days after its end: sales rows that arrived
    later are in no week's figures and count for all-time buyers once they had arrived.
    """
    ends = _check_ends(ends, days)
    lo, hi, n = ends[0] - dt.timedelta(days=days), ends[-1], len(ends)
    shops = report_shops(tables, settings)
    tx = F.col(TX)

    k = reported_in(lo, days, known_after)
    on_time = F.lit(True) if known_after is None else k == window_index(tx, lo, days)
    per_pair = (positive(tables.purchase).where(in_range(tx, None, hi) & (k < n))
                .groupBy("shop_id", "member_id", k.alias("k"))
                .agg(F.sum(F.when(on_time, F.lit(1).cast("bigint"))).alias("n"), F.sum(F.when(on_time, F.col(AMT))).alias("amt")))
    pairs = (exclude_frozen(per_pair, tables.members).join(shops, "shop_id", "inner")
             .groupBy("mall_name", "member_id", "k").agg(F.sum("n").alias("n"), F.sum("amt").alias("amt")))

    weekly = _with_first_week(pairs, ["mall_name"]).groupBy("mall_name", "k").agg(
        F.count(F.when((F.col("k") >= 0) & F.col("n").isNotNull(), F.col("member_id"))).alias("n_uniq_member"),
        F.sum(F.when(F.col("k") >= 0, F.col("amt"))).alias("total_purchase"),
        F.sum(F.when(F.col("k") >= 0, F.col("n"))).alias("n_transaction"),
        F.count(F.when(F.col("is_new"), 1)).alias("new_b"))
    upto = Window.partitionBy("mall_name").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weeks = _carry_forward(weekly.withColumn("cum_b", F.sum("new_b").over(upto)), ["mall_name"], n)

    def this_week(col: str) -> Column:
        return F.when(F.col("same_week"), F.col(col))

    rows = weeks.where(F.col("k_out") >= 0).select(
        "mall_name", F.col("k_out").alias("k"), "cum_b",
        this_week("n_uniq_member").alias("n_uniq_member"), this_week("total_purchase").alias("total_purchase"),
        this_week("n_transaction").alias("n_transaction"))
    # A week's report exists only if the week holds a counted sale at any mall; the window
    # per week spans one row per mall name.
    any_sale = F.max(F.coalesce(F.col("n_transaction"), F.lit(0))).over(Window.partitionBy("k"))
    rows = rows.withColumn("_any_sale", any_sale).where(F.col("_any_sale") > 0).drop("_any_sale")

    points = (tables.point_issue.where(in_range(F.col("created_datetime"), lo, hi))
              .transform(lambda d: exclude_frozen(d, tables.members))
              .groupBy("sales_id", window_index(F.col("created_datetime"), lo, days).alias("k"))
              .agg(F.sum("point").alias("points")))
    sales = (window_sales_at_shops(tables.purchase.where(on_time), tables.members, shops, lo, hi)
             .select("sales_id", "mall_name", window_index(tx, lo, days).alias("k")))
    mall_points = (sales.join(points, ["sales_id", "k"], "inner")
                   .groupBy("mall_name", "k").agg(F.sum("points").alias("total_point_issue")))
    rows = _null_safe_join(rows, mall_points, ["mall_name", "k"], "left")
    report = rows.select(
        window_end(F.col("k"), lo, days).alias("end_date"), "mall_name",
        "n_uniq_member", "total_purchase", "n_transaction",
        ratio("total_purchase", "n_transaction").alias("avg_transaction_amount"),
        "total_point_issue", F.col("cum_b").alias("cum_unique_purchaser"))
    report = fill_missing(report)
    cols = [F.col("end_date")] + [F.col(c).cast(t).alias(c) for c, t in MALL_COLUMNS.items()]
    return report.select(*cols).orderBy("end_date", "mall_name")


def tenant_report_backfill(tables: LoyaltyTables, ends: Sequence[dt.date], days: int = 7,
                           settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The tenant report for every end, with ``end_date`` in front and no fillers or labels."""
    ends = _check_ends(ends, days)
    lo, hi, n = ends[0] - dt.timedelta(days=days), ends[-1], len(ends)
    tx = F.col(TX)
    corr = correction_condition(settings.corrections)

    rows = positive(tables.purchase).where(in_range(tx, None, hi) | corr)
    distinct_rows = rows.groupBy(*COPY_KEY).agg(F.count(F.lit(1)).alias("copies"))
    per_pair = distinct_rows.groupBy("shop_id", "member_id", window_index(tx, lo, days).alias("k")).agg(
        F.count(F.lit(1)).alias("hist_n"), F.sum(AMT).alias("hist_amt"),
        F.sum("copies").alias("cur_n"), F.sum(F.col(AMT) * F.col("copies")).alias("cur_amt"),
        F.sum(F.when(corr, F.lit(1))).alias("corr_n"), F.sum(F.when(corr, F.col(AMT))).alias("corr_amt"))
    flagged = per_pair.join(frozen_flags(tables.members), "member_id", "left")
    frozen = F.coalesce(F.col("frozen"), F.lit(False))
    # Counted members keep their history in its window and current figures for reported
    # windows; frozen members keep only correction sales, which enter every end's history.
    kept = flagged.where((~frozen & (F.col("k") < n)) | (frozen & F.col("corr_n").isNotNull()))
    entries = kept.select(
        "shop_id", "member_id",
        F.when(frozen, F.lit(-1)).otherwise(F.col("k")).alias("k"),
        F.when(frozen, F.col("corr_n")).otherwise(F.col("hist_n")).alias("hist_n"),
        F.when(frozen, F.col("corr_amt")).otherwise(F.col("hist_amt")).alias("hist_amt"),
        F.when(~frozen & (F.col("k") >= 0), F.col("cur_n")).alias("cur_n"),
        F.when(~frozen & (F.col("k") >= 0), F.col("cur_amt")).alias("cur_amt"))

    weekly = _with_first_week(entries, ["shop_id"]).groupBy("shop_id", "k").agg(
        F.sum("hist_n").alias("hist_n"), F.sum("hist_amt").alias("hist_amt"),
        F.sum("cur_n").alias("cur_n"), F.sum("cur_amt").alias("cur_amt"),
        F.count(F.when(F.col("cur_n").isNotNull() & F.col("member_id").isNotNull(), 1)).alias("cur_b"),
        F.count(F.when(F.col("is_new"), 1)).alias("new_b"))
    upto = Window.partitionBy("shop_id").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("shop_id").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    totals = weekly.select(
        "shop_id", "k", "cur_n", "cur_amt", "cur_b",
        F.sum("new_b").over(before).alias("b_before"), F.sum("new_b").over(upto).alias("b_upto"),
        F.sum("hist_amt").over(before).alias("amt_before"), F.sum("hist_amt").over(upto).alias("amt_upto"),
        F.sum("hist_n").over(before).alias("n_before"), F.sum("hist_n").over(upto).alias("n_upto"))
    weeks = _carry_forward(totals, ["shop_id"], n)

    def last(before_col: str, upto_col: str) -> Column:
        # History before the reported week: before this row in its own week, all of it after.
        return F.when(F.col("same_week"), F.col(before_col)).otherwise(F.col(upto_col))

    def this_week(col: str) -> Column:
        return F.when(F.col("same_week"), F.col(col))

    kpis = weeks.where(F.col("k_out") >= 0).select(
        "shop_id", F.col("k_out").alias("k"),
        last("b_before", "b_upto").alias("last_unique_purchaser"),
        F.when(F.col("same_week") & F.col("cur_n").isNotNull(), F.col("cur_b")).alias("current_unique_purchaser"),
        F.col("b_upto").alias("cum_unique_purchaser"),
        last("amt_before", "amt_upto").alias("last_amount"),
        this_week("cur_amt").alias("current_amount"),
        F.col("amt_upto").alias("cum_amount"),
        last("n_before", "n_upto").alias("last_transactions"),
        this_week("cur_n").alias("current_transactions"),
        F.col("n_upto").alias("cum_transactions"),
    )

    directory = tenant_directory(tables, settings).drop("contract_id")
    per_end = directory.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    joined = per_end.join(kpis, ["shop_id", "k"], "left")
    joined = joined.withColumns({
        "last_avg_amount": ratio("last_amount", "last_transactions"),
        "cum_avg_amount": ratio("cum_amount", "cum_transactions"),
        "end_date": window_end(F.col("k"), lo, days),
        "_no_mall": F.col("mall_name").isNull(),
    })
    filled = fill_missing(joined).orderBy("end_date", "_no_mall", "mall_name", "shop_id", "contract_type")
    measures = {c: t for c, t in MEASURE_COLUMNS.items() if not c.startswith("filler")}
    cols = [F.col("end_date")] + [F.col(c).cast(t).alias(c) for c, t in {**NAME_COLUMNS, **measures}.items()]
    return filled.select(*cols)


def shop_weekly_kpis(tables: LoyaltyTables, anchor: dt.date) -> DataFrame:
    """Per shop and week ``[anchor + 7k - 7, anchor + 7k)``: buyers, spend and transactions."""
    tx = F.col(TX)
    week_start = F.date_add(F.lit(anchor),
                            (F.floor(F.datediff(F.to_date(tx), F.lit(anchor)) / F.lit(7)) * 7).cast("int"))
    per_pair = (positive(tables.purchase).where(tx.isNotNull())
                .groupBy("shop_id", "member_id", week_start.alias("week_start"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum(AMT).alias("amt")))
    counted = exclude_frozen(per_pair, tables.members)
    return counted.groupBy("shop_id", "week_start").agg(
        F.count("member_id").cast("bigint").alias("buyers"),
        F.sum("amt").cast("decimal(28,2)").alias("amount"),
        F.sum("n").cast("bigint").alias("transactions"))
