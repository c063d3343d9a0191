"""Counted sales and their measures.

A sale counts (is *eligible*) when its invoice is positive and its member is not frozen; a
sale with no card or an unknown card still counts. Reports measure counted sales in a window
``[start, end)`` and over history before a cutoff.

The heavy inputs are the sales history and the member table. The plans here keep their
shuffles small:

* Measures per shop or mall are first aggregated per ``(shop, member)`` pair, with map-side
  partial aggregation, and only then matched against the frozen members. The freeze depends
  only on the member, so filtering pairs gives the same result as filtering sales rows, while
  the shuffle carries pairs instead of rows. A card that makes a third of all sales becomes a
  single pair per shop and task.
* Distinct buyers are counted as pairs with a flag, so one aggregation yields buyers, spend and
  transactions for several periods without an exact distinct count per period.
* History that must be free of re-delivered rows is deduplicated by one aggregation over the
  whole row, which spreads evenly over tasks whatever the key skew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import CorrectionRule
from ..sources.schemas import PURCHASE_COLUMNS
from .members import frozen_members

TX = "transaction_datetime"
AMT = "sales_settlement_amount"

# Sales rows that agree on sales id and arrival time are copies of one delivery, so these
# columns identify a whole row; the measures need only these, and the invoice text and total
# (already known to be positive) need not travel through the de-duplication shuffle.
COPY_KEY = ("sales_id", "created_datetime", "shop_id", "member_id", TX, AMT)


def wall_clock(value: dt.datetime | dt.date) -> Column:
    """A zone-free timestamp literal.

    Built from text, because a Python ``datetime`` literal would be read in the Python
    process's time zone and compared in the session's; the cast folds to a constant, so the
    comparison still reaches the Parquet scan.
    """
    return F.lit(_ts(value).isoformat(sep=" ")).cast("timestamp_ntz")


def in_range(col: Column, lo: dt.datetime | dt.date | None, hi: dt.datetime | dt.date | None) -> Column:
    """``lo <= col < hi``; a missing bound is open. NULL never passes."""
    cond = col.isNotNull()
    if lo is not None:
        cond = cond & (col >= wall_clock(lo))
    if hi is not None:
        cond = cond & (col < wall_clock(hi))
    return cond


def _ts(value: dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime(value.year, value.month, value.day)


def positive(purchase: DataFrame) -> DataFrame:
    """Sales whose invoice is above zero (a NULL invoice is not)."""
    return purchase.where(F.col("invoice_original_amount") > 0)


def exclude_frozen(df: DataFrame, member: DataFrame) -> DataFrame:
    """Rows whose ``member_id`` is not a frozen member's; NULL and unknown members stay.

    A broadcast hint on ``member`` carries over to the frozen ids it yields.
    """
    return df.join(frozen_members(member), "member_id", "left_anti")


def frozen_ids_for(rows: DataFrame, member: DataFrame, member_is_small: bool) -> DataFrame:
    """Frozen member ids to match ``rows`` against, without shuffling ``rows`` by member.

    A small member table is used as it is (and broadcast). Otherwise the distinct member ids of
    ``rows`` (reduced map-side, one row per id and task) are matched to the frozen members
    first; the result holds only frozen members who appear in ``rows`` and is broadcast at run
    time when small.
    """
    if member_is_small:
        return frozen_members(member)
    ids = rows.select("member_id").where(F.col("member_id").isNotNull()).distinct()
    return ids.join(frozen_members(member), "member_id", "left_semi")


def frozen_flags(member: DataFrame) -> DataFrame:
    """``(member_id, frozen = true)`` for every frozen member, for a left join."""
    return frozen_members(member).select("member_id", F.lit(True).alias("frozen"))


def frozen_member_sales(purchase: DataFrame, member: DataFrame, shops: DataFrame,
                        start: dt.date, end: dt.date) -> DataFrame:
    """Per mall name: positive window sales by frozen members, which the freeze removes."""
    rows = positive(purchase).where(in_range(F.col(TX), start, end))
    frozen_rows = rows.join(frozen_members(member), "member_id", "left_semi").join(shops, "shop_id", "inner")
    return frozen_rows.groupBy("mall_name").agg(
        F.count_distinct("member_id").cast("bigint").alias("frozen_members"),
        F.sum(AMT).cast("decimal(28,2)").alias("amount"),
        F.count(F.lit(1)).cast("bigint").alias("transactions"))


def eligible_sales(purchase: DataFrame, member: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Counted sales with ``transaction_datetime`` in ``[start, end)``, all columns, repeats kept."""
    rows = positive(purchase).where(in_range(F.col(TX), start, end))
    return exclude_frozen(rows, member).select(*PURCHASE_COLUMNS)


def correction_condition(rules: Sequence[CorrectionRule]) -> Column:
    """Rows that fall under a correction rule: the rule's shop and time range."""
    cond = F.lit(False)
    for rule in rules:
        cond = cond | ((F.col("shop_id") == F.lit(rule.shop_id)) & in_range(F.col(TX), rule.start, rule.end))
    return cond


def correction_sales(purchase: DataFrame, member: DataFrame, rules: Sequence[CorrectionRule]) -> DataFrame:
    """Positive sales by frozen members that a correction rule adds back to shop history."""
    rows = positive(purchase).where(correction_condition(rules))
    return rows.join(frozen_members(member), "member_id", "left_semi").select(*PURCHASE_COLUMNS)


def corrected_history(purchase: DataFrame, member: DataFrame, cutoff: dt.datetime | dt.date,
                      rules: Sequence[CorrectionRule], member_is_small: bool = True) -> DataFrame:
    """Distinct whole rows of counted sales before ``cutoff`` plus the correction sales.

    Duplicates are removed over all columns, so two versions of a ``sales_id`` that differ in
    any column are both kept. ``member_is_small = False`` matches the history's distinct
    members to the frozen ones first, so the history rows are not shuffled by member.
    """
    rows = positive(purchase).where(in_range(F.col(TX), None, cutoff))
    history = rows.join(frozen_ids_for(rows, member, member_is_small), "member_id", "left_anti")
    return (history.select(*PURCHASE_COLUMNS)
            .unionByName(correction_sales(purchase, member, rules))
            .distinct())


def shop_period_measures(purchase: DataFrame, member: DataFrame, end: dt.date, days: int,
                         rules: Sequence[CorrectionRule],
                         last_range: tuple[dt.date | None, dt.date] | None = None,
                         cum_range: tuple[dt.date | None, dt.date] | None = None,
                         history: DataFrame | None = None) -> DataFrame:
    """Per shop: buyers, spend and transactions in three sets of sales.

    * ``current``: counted sales in ``[end - days, end)``, repeated rows counted each time.
    * ``last``: distinct counted rows before ``end - days`` plus correction sales.
    * ``cum``: distinct counted rows before ``end`` plus correction sales.

    ``last_range`` and ``cum_range`` replace the two history sets by ``[lo, hi)`` bounds; then
    correction sales count only inside those bounds too. A set without rows for a shop gives
    NULL measures; one row per shop present in any set.

    Plan: one pass over positive sales; whole-row deduplication (on :data:`COPY_KEY`) with a
    copy count; one aggregation per ``(shop, member)``; the freeze applied to those pairs; one
    aggregation per shop.

    ``history``, when given, is a table of the distinct sales rows kept up to date elsewhere
    (see ``purchase_history_dedup``). The history sets are then read from it without the
    whole-history de-duplication shuffle, and only the window's rows of ``purchase`` are
    de-duplicated to count their copies.
    """
    start = end - dt.timedelta(days=days)
    bounded = last_range is not None or cum_range is not None
    last_lo, last_hi = last_range or (None, start)
    cum_lo, cum_hi = cum_range or (None, end)
    lo = None if last_lo is None or cum_lo is None else min(_ts(start), _ts(last_lo), _ts(cum_lo))
    hi = max(_ts(end), _ts(last_hi), _ts(cum_hi))
    needed = in_range(F.col(TX), lo, hi)
    corr = correction_condition(rules)

    if history is None:
        rows = positive(purchase).where(needed if bounded else needed | corr)
        distinct_rows = (rows.groupBy(*COPY_KEY).agg(F.count(F.lit(1)).alias("copies"))
                         .withColumns({"use_hist": F.lit(True), "use_cur": F.lit(True)}))
    else:
        past = (positive(history).where(needed if bounded else needed | corr).select(*COPY_KEY)
                .withColumns({"copies": F.lit(1).cast("bigint"), "use_hist": F.lit(True),
                              "use_cur": F.lit(False)}))
        week = (positive(purchase).where(in_range(F.col(TX), start, end))
                .groupBy(*COPY_KEY).agg(F.count(F.lit(1)).alias("copies"))
                .withColumns({"use_hist": F.lit(False), "use_cur": F.lit(True)}))
        distinct_rows = past.unionByName(week)

    in_cur = in_range(F.col(TX), start, end) & F.col("use_cur")
    in_last = in_range(F.col(TX), last_lo, last_hi) & F.col("use_hist")
    in_cum = in_range(F.col(TX), cum_lo, cum_hi) & F.col("use_hist")
    corr = corr & F.col("use_hist")
    corr_last = corr & in_last if bounded else corr
    corr_cum = corr & in_cum if bounded else corr
    one = F.lit(1).cast("bigint")
    pairs = distinct_rows.groupBy("shop_id", "member_id").agg(
        F.sum(F.when(in_cur, F.col("copies"))).alias("cur_n"),
        F.sum(F.when(in_cur, F.col(AMT) * F.col("copies"))).alias("cur_amt"),
        F.sum(F.when(in_last, one)).alias("last_n"),
        F.sum(F.when(in_last, F.col(AMT))).alias("last_amt"),
        F.sum(F.when(in_cum, one)).alias("cum_n"),
        F.sum(F.when(in_cum, F.col(AMT))).alias("cum_amt"),
        F.sum(F.when(corr_last, one)).alias("corr_last_n"),
        F.sum(F.when(corr_last, F.col(AMT))).alias("corr_last_amt"),
        F.sum(F.when(corr_cum, one)).alias("corr_cum_n"),
        F.sum(F.when(corr_cum, F.col(AMT))).alias("corr_cum_amt"),
    )
    frozen = F.coalesce(F.col("frozen"), F.lit(False))
    counted = pairs.join(frozen_flags(member), "member_id", "left").select(
        "shop_id", "member_id",
        F.when(~frozen, F.col("cur_n")).alias("cur_n"),
        F.when(~frozen, F.col("cur_amt")).alias("cur_amt"),
        F.when(frozen, F.col("corr_last_n")).otherwise(F.col("last_n")).alias("last_n"),
        F.when(frozen, F.col("corr_last_amt")).otherwise(F.col("last_amt")).alias("last_amt"),
        F.when(frozen, F.col("corr_cum_n")).otherwise(F.col("cum_n")).alias("cum_n"),
        F.when(frozen, F.col("corr_cum_amt")).otherwise(F.col("cum_amt")).alias("cum_amt"),
    ).where(F.col("cur_n").isNotNull() | F.col("last_n").isNotNull() | F.col("cum_n").isNotNull())

    def buyers(n: str) -> Column:
        return F.count(F.when(F.col(n).isNotNull() & F.col("member_id").isNotNull(), 1))

    per_shop = counted.groupBy("shop_id").agg(
        buyers("last_n").alias("last_b"), buyers("cur_n").alias("cur_b"), buyers("cum_n").alias("cum_b"),
        F.sum("last_amt").alias("last_amount"), F.sum("cur_amt").alias("current_amount"),
        F.sum("cum_amt").alias("cum_amount"),
        F.sum("last_n").alias("last_transactions"), F.sum("cur_n").alias("current_transactions"),
        F.sum("cum_n").alias("cum_transactions"),
    )

    def present(n: str, value: str) -> Column:
        return F.when(F.col(n).isNotNull(), F.col(value))

    return per_shop.select(
        "shop_id",
        present("last_transactions", "last_b").cast("bigint").alias("last_unique_purchaser"),
        present("current_transactions", "cur_b").cast("bigint").alias("current_unique_purchaser"),
        present("cum_transactions", "cum_b").cast("bigint").alias("cum_unique_purchaser"),
        F.col("last_amount").cast("decimal(28,2)").alias("last_amount"),
        F.col("current_amount").cast("decimal(28,2)").alias("current_amount"),
        F.col("cum_amount").cast("decimal(28,2)").alias("cum_amount"),
        F.col("last_transactions").cast("bigint").alias("last_transactions"),
        F.col("current_transactions").cast("bigint").alias("current_transactions"),
        F.col("cum_transactions").cast("bigint").alias("cum_transactions"),
    )


def mall_buyer_pairs(purchase: DataFrame, member: DataFrame, shops: DataFrame,
                     start: dt.date, end: dt.date) -> DataFrame:
    """Per ``(mall_name, member_id)``: window transactions and spend of counted sales before ``end``.

    ``cur_n`` and ``cur_amt`` cover ``[start, end)`` and are NULL for pairs with history only.
    ``shops`` maps ``shop_id`` to ``mall_name`` (:func:`shop_directory`).
    """
    in_cur = in_range(F.col(TX), start, end)
    one = F.lit(1).cast("bigint")
    per_shop_member = (positive(purchase).where(in_range(F.col(TX), None, end))
                       .groupBy("shop_id", "member_id")
                       .agg(F.sum(F.when(in_cur, one)).alias("cur_n"),
                            F.sum(F.when(in_cur, F.col(AMT))).alias("cur_amt")))
    counted = exclude_frozen(per_shop_member, member)
    return (counted.join(shops, "shop_id", "inner")
            .groupBy("mall_name", "member_id")
            .agg(F.sum("cur_n").alias("cur_n"), F.sum("cur_amt").alias("cur_amt")))


def mall_measures(pairs: DataFrame) -> DataFrame:
    """Per mall name from :func:`mall_buyer_pairs`: window buyers, spend and transactions and
    all-time buyers. One row per name with counted sales before the end."""
    agg = pairs.groupBy("mall_name").agg(
        F.count(F.when(F.col("cur_n").isNotNull() & F.col("member_id").isNotNull(), 1)).alias("n_uniq_member"),
        F.sum("cur_amt").alias("total_purchase"),
        F.sum("cur_n").alias("n_transaction"),
        F.count("member_id").alias("cum_unique_purchaser"),
    )
    return agg.select(
        "mall_name",
        F.when(F.col("n_transaction").isNotNull(), F.col("n_uniq_member")).cast("bigint").alias("n_uniq_member"),
        F.col("total_purchase").cast("decimal(28,2)").alias("total_purchase"),
        F.col("n_transaction").cast("bigint").alias("n_transaction"),
        F.col("cum_unique_purchaser").cast("bigint").alias("cum_unique_purchaser"),
    )


def window_sales_at_shops(purchase: DataFrame, member: DataFrame, shops: DataFrame,
                          start: dt.date, end: dt.date) -> DataFrame:
    """Counted sales in ``[start, end)`` at the given shops, with their ``mall_name``."""
    return eligible_sales(purchase, member, start, end).join(shops, "shop_id", "inner").select(
        *PURCHASE_COLUMNS, "mall_name")
