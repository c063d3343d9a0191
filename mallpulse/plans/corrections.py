"""What has changed in reports that were published before all sales had arrived."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, ReportSettings
from ..operators.sales import TX, in_range, positive
from ..sources import PURCHASE_COLUMNS, LoyaltyTables
from .backfill import mall_sales_backfill, reported_in, window_end, window_index

FIGURES = ("n_uniq_member", "total_purchase", "n_transaction", "total_point_issue", "cum_unique_purchaser")

#: Reports are published when this many days have passed since their end.
KNOWN_AFTER = 1


def report_corrections(tables: LoyaltyTables, ends: Sequence[dt.date], days: int = 7,
                       settings: ReportSettings = DEFAULT_SETTINGS, known_after: int = KNOWN_AFTER) -> DataFrame:
    """Per report, mall name and figure that has changed since it was published: the value then and now.

    A mall that a report lacks has 0 for every figure. Only sales rows arrive late; the other tables
    count as they stand for both values. Each side reads the sales once for all reports.
    """
    versions = []
    for version, known in (("published", known_after), ("revised", None)):
        report = mall_sales_backfill(tables, ends, days, settings, known)
        figures = F.array(*[F.struct(F.lit(name).alias("figure"), F.col(name).cast("decimal(28,2)").alias("value")) for name in FIGURES])
        versions.append(report.select("end_date", "mall_name", F.explode(figures).alias("f")).select("end_date", "mall_name", "f.*", F.lit(version).alias("version")))
    value = lambda version: F.coalesce(F.sum(F.when(F.col("version") == version, F.col("value"))), F.lit(0)).cast("decimal(28,2)").alias(version)
    both = versions[0].unionByName(versions[1]).groupBy("end_date", "mall_name", "figure").agg(value("published"), value("revised"))
    return both.where("published != revised")


def late_sales(tables: LoyaltyTables, ends: Sequence[dt.date], days: int = 7, known_after: int = KNOWN_AFTER) -> DataFrame:
    """Positive sales rows behind each report that it did not know when published, with its ``end_date``.

    A row is behind the report of its own week and, through all-time buyers, behind the later ones that
    were published before it arrived.
    """
    ends = sorted(ends)
    lo = ends[0] - dt.timedelta(days=days)
    known, sold = reported_in(lo, days, known_after), window_index(F.col(TX), lo, days)
    late = positive(tables.purchase).where(in_range(F.col(TX), None, ends[-1]) & (known > F.greatest(sold, F.lit(0))))
    missed = F.explode(F.sequence(F.greatest(sold, F.lit(0)), F.least(known, F.lit(len(ends))) - 1))
    return late.select(missed.alias("k"), *PURCHASE_COLUMNS).select(window_end(F.col("k"), lo, days).alias("end_date"), *PURCHASE_COLUMNS)
