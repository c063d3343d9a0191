"""Tenant report: for every contracted shop in a real mall, buyers, spend and transactions
before the period (``last_*``), in it (``current_*``) and up to its end (``cum_*``).

History figures are taken over de-duplicated counted sales plus the correction sales that add
frozen members' sales back at the rule's shop. A shop with several active lease rows appears
once per row, with the same figures. Missing figures become 0 (``'0'`` in text).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, Period, ReportSettings
from ..functions import fill_missing, ratio
from ..operators.dimensions import active_contracts, tenant_directory as tenant_rows
from ..operators.sales import shop_period_measures
from ..sources import LoyaltyTables

MEASURE_COLUMNS = {
    "last_unique_purchaser": "bigint",
    "current_unique_purchaser": "bigint",
    "cum_unique_purchaser": "bigint",
    "filler1": "string",
    "last_amount": "decimal(28,2)",
    "current_amount": "decimal(28,2)",
    "cum_amount": "decimal(28,2)",
    "filler2": "string",
    "last_transactions": "bigint",
    "current_transactions": "bigint",
    "cum_transactions": "bigint",
    "filler3": "string",
    "last_avg_amount": "double",
    "cum_avg_amount": "double",
}
NAME_COLUMNS = {
    "mall_name": "string",
    "shop_code": "string",
    "shop_id": "bigint",
    "shop_name": "string",
    "contract_type": "string",
    "category_sc": "string",
}
LABEL_COLUMNS = (
    "current_month_start",
    "current_month_end",
    "current_week_start",
    "current_week_end",
    "last_month_start",
    "last_month_end",
)
REPORT_COLUMNS = {**NAME_COLUMNS, **MEASURE_COLUMNS, **{c: "string" for c in LABEL_COLUMNS}}


def tenant_directory(tables: LoyaltyTables, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The tenant report's row set, with ``contract_id``; broadcast when its sources are small."""
    leases = tables.bounded(active_contracts(tables.dimension("contract"), tables.dimension("contract_shop_mapping")),
                            "contract", "contract_shop_mapping")
    rows = tenant_rows(tables.dimension("shop"), tables.dimension("shop_category"), tables.dimension("mall"),
                       leases, settings.non_shop_ids, settings.contract_labels)
    return tables.bounded(rows, "shop", "shop_category", "mall", "contract", "contract_shop_mapping")


def shop_period_kpis(tables: LoyaltyTables, end: dt.date, days: int = 7,
                     settings: ReportSettings = DEFAULT_SETTINGS, monthly: bool = False,
                     history: DataFrame | None = None) -> DataFrame:
    """Per shop with sales in any set: ``last_*``, ``current_*`` and ``cum_*`` measures.

    ``history`` is an optional maintained table of distinct sales rows for the history sets.
    """
    period = Period(end, days)
    last_range = cum_range = None
    if monthly:
        labels = period.labels()
        last_range = (labels["last_month_start"], labels["last_month_end"])
        cum_range = (labels["current_month_start"], period.end)
    return shop_period_measures(tables.purchase, tables.members, period.end, days,
                                settings.corrections, last_range, cum_range, history)


def finish_tenant_rows(rows: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Averages, zero filling and order (mall name with missing names last, shop, lease type)."""
    rows = rows.withColumns({
        "filler1": F.lit(""), "filler2": F.lit(""), "filler3": F.lit(""),
        "last_avg_amount": ratio("last_amount", "last_transactions"),
        "cum_avg_amount": ratio("cum_amount", "cum_transactions"),
        "_no_mall": F.col("mall_name").isNull(),
    })
    filled = fill_missing(rows)
    return filled.orderBy(*extra_keys, "_no_mall", "mall_name", "shop_id", "contract_type")


def tenant_report(tables: LoyaltyTables, end: dt.date, days: int = 7,
                  settings: ReportSettings = DEFAULT_SETTINGS, monthly: bool = False,
                  with_sales_only: bool = False, history: DataFrame | None = None) -> DataFrame:
    """The tenant report for the window ``[end - days, end)``.

    ``monthly`` bounds the history figures by the printed month labels; ``with_sales_only``
    keeps only shops with a sale in any of the three sets. ``history`` is an optional
    maintained table of distinct sales rows, which spares the weekly run the de-duplication of
    the whole sales history.
    """
    period = Period(end, days)
    kpis = shop_period_kpis(tables, period.end, days, settings, monthly, history)
    directory = tenant_directory(tables, settings).drop("contract_id")
    # Every directory row stays. The per-shop figures are the build side once their runtime
    # size is known to be small (adaptive execution); otherwise both sides are shuffled.
    rows = directory.join(kpis, "shop_id", "inner" if with_sales_only else "left")
    finished = finish_tenant_rows(rows)
    labels = {k: F.lit(v.isoformat()) for k, v in period.labels().items()}
    cols = [F.col(c).cast(t).alias(c) for c, t in {**NAME_COLUMNS, **MEASURE_COLUMNS}.items()]
    cols += [labels[c].alias(c) for c in LABEL_COLUMNS]
    return finished.select(*cols)


def tenant_mall_totals(tables: LoyaltyTables, end: dt.date, days: int = 7,
                       settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per mall name of the tenant report: its contracted shops and their figures, each shop once.

    The tenant report lists a shop once per active lease row, so summing its columns counts
    such shops several times. Here every shop counts once. Buyers are not summed across shops
    (a member may buy in several); the totals are spend and transactions.
    """
    period = Period(end, days)
    kpis = shop_period_kpis(tables, period.end, days, settings)
    shops = tenant_directory(tables, settings).select("shop_id", "mall_name").distinct()
    joined = shops.join(kpis, "shop_id", "left")
    zero = F.lit(0).cast("decimal(28,2)")
    return joined.groupBy("mall_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("tenant_shops"),
        F.count(F.when(F.col("current_transactions") > 0, 1)).cast("bigint").alias("shops_with_sales"),
        F.coalesce(F.sum("last_amount"), zero).cast("decimal(28,2)").alias("last_amount"),
        F.coalesce(F.sum("current_amount"), zero).cast("decimal(28,2)").alias("current_amount"),
        F.coalesce(F.sum("cum_amount"), zero).cast("decimal(28,2)").alias("cum_amount"),
        F.coalesce(F.sum("last_transactions"), F.lit(0)).cast("bigint").alias("last_transactions"),
        F.coalesce(F.sum("current_transactions"), F.lit(0)).cast("bigint").alias("current_transactions"),
        F.coalesce(F.sum("cum_transactions"), F.lit(0)).cast("bigint").alias("cum_transactions"),
    )
