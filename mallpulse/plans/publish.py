"""Scheduled runs: the weekly report set, source snapshots and the de-duplicated sales history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from ..config import DEFAULT_SETTINGS, ReportSettings
from ..sources import PURCHASE_COLUMNS, SCHEMAS, LoyaltyTables
from ..sources.report_store import check_source_types, read_if_exists, snapshot_tables, \
    write_reports
from .mall_sales import mall_sales_report
from .member_growth import member_growth_report
from .tenant import tenant_report

REPORT_TABLES = ("loyalty_member", "mall", "shop", "shop_category", "contract", "contract_shop_mapping",
                 "purchase", "point_issue")
SNAPSHOT_TABLES = (*REPORT_TABLES, "coupon")

HISTORY_SCHEMA = StructType([*SCHEMAS["purchase"].fields]).add("created_month", DateType())

# Files that a month of the sales history is spread over, at most.
FILES_PER_MONTH = 32


def weekly_report_set(tables: LoyaltyTables, end: dt.date, days: int = 7,
                      settings: ReportSettings = DEFAULT_SETTINGS,
                      history: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three weekly reports over one shared period, by their published names."""
    return {
        "member_report": member_growth_report(tables, end, days, settings),
        "sales_report": mall_sales_report(tables, end, days, settings),
        "tenant_report": tenant_report(tables, end, days, settings, history=history),
    }


def weekly_loyalty_reports(spark: SparkSession, tables: LoyaltyTables, out_dir: str, end: dt.date,
                           days: int = 7, run_date: dt.date | None = None,
                           settings: ReportSettings = DEFAULT_SETTINGS,
                           history: DataFrame | None = None) -> DataFrame:
    """Check the sources, build the three reports and publish them under ``run_date``.

    Returns one row per report: its name, the period end and the rows written.
    """
    run_date = run_date or dt.date.today()
    check_source_types(tables, list(REPORT_TABLES))
    written = write_reports(spark, weekly_report_set(tables, end, days, settings, history), out_dir, run_date)
    return written.select("report", F.lit(end).alias("end_date"),
                          F.col("rows_written").alias("row_count"))


def source_table_snapshot(spark: SparkSession, tables: LoyaltyTables, out_dir: str,
                          snapshot_date: dt.date | None = None) -> DataFrame:
    """Copy the nine source tables, checked and with declared types, under one snapshot date."""
    return snapshot_tables(spark, tables, list(SNAPSHOT_TABLES), out_dir, snapshot_date or dt.date.today())


def purchase_history_dedup(spark: SparkSession, new_rows: DataFrame, history_dir: str) -> DataFrame:
    """Merge sales rows into a history table that holds each distinct whole row once.

    The history is partitioned by the month of ``created_datetime``. Copies of a row share that
    time, so only the months present in ``new_rows`` are rewritten: their stored rows and the new
    rows are united, de-duplicated and written back with dynamic partition overwrite. The
    merged months are first written to a staging folder under ``history_dir``, which every run
    overwrites, so the overwrite of the history never reads the files it replaces. Re-running with rows already present changes nothing.
    """
    incoming = new_rows.select(*PURCHASE_COLUMNS).withColumn("created_month", F.trunc("created_datetime", "month"))
    months = [row[0] for row in incoming.select("created_month").distinct().collect()]
    stored = read_if_exists(spark, history_dir, HISTORY_SCHEMA)
    if months:
        merged = incoming
        if stored is not None:  # literal months, so that only their folders are read
            merged = merged.unionByName(stored.where(F.col("created_month").isin(months)))
        staging = f"{history_dir.rstrip('/')}/_staging"
        (merged.distinct().repartition("created_month", F.pmod(F.xxhash64("sales_id"), F.lit(FILES_PER_MONTH)))
         .write.mode("overwrite").partitionBy("created_month").parquet(staging))
        (spark.read.schema(HISTORY_SCHEMA).parquet(staging)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("created_month").parquet(history_dir))
        stored = spark.read.schema(HISTORY_SCHEMA).parquet(history_dir)
    if stored is None:
        return spark.createDataFrame([], SCHEMAS["purchase"])
    return stored.select(*PURCHASE_COLUMNS)
