"""Dated report datasets: round trips, reruns, empty reports and failing sources."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mallpulse import jobs
from mallpulse.plans.publish import purchase_history_dedup
from mallpulse.sources import LoyaltyTables, SchemaError
from mallpulse.sources.report_store import read_report, report_path, write_report, write_reports, write_spreadsheet_csv

RUN = dt.date(2016, 1, 4)


def test_round_trip_keeps_rows_columns_and_text(spark, sf0001):
    base = tempfile.mkdtemp(prefix="reports-")
    report = jobs.tenant_report(spark, sf0001, "2015-12-14")
    write_reports(spark, {"tenant_report": report}, base, RUN)
    back = read_report(spark, base, "tenant_report", RUN)
    assert back.columns == report.columns
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in report.schema]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, report.collect()))


def test_csv_round_trip_keeps_chinese_and_empty_text(spark, sf0001):
    base = tempfile.mkdtemp(prefix="reports-csv-")
    report = jobs.tenant_report(spark, sf0001, "2015-12-14")
    write_report(report, base, "tenant_report", RUN, fmt="csv")
    back = read_report(spark, base, "tenant_report", RUN, fmt="csv", schema=report.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, report.collect()))
    assert back.where(F.col("filler1") == "").count() == report.count()


def test_rerun_replaces_same_date_only(spark, sf0001):
    base = tempfile.mkdtemp(prefix="reports-rerun-")
    report = jobs.mall_sales_report(spark, sf0001, "2015-12-14")
    write_report(report, base, "sales_report", RUN)
    write_report(report, base, "sales_report", RUN + dt.timedelta(days=7))
    empty = report.where(F.lit(False))
    write_report(empty, base, "sales_report", RUN)
    again = read_report(spark, base, "sales_report", RUN)
    assert again.count() == 0 and again.columns == report.columns
    assert read_report(spark, base, "sales_report", RUN + dt.timedelta(days=7)).count() == report.count()


def test_rerun_after_partial_write(spark, sf0001):
    base = tempfile.mkdtemp(prefix="reports-partial-")
    target = os.path.join(base, "member_report", f"run_date={RUN.isoformat()}")
    os.makedirs(target)
    # A stray, deliberately broken file, made up for the test, as a stopped write would leave.
    with open(os.path.join(target, "part-00000-stale.parquet"), "wb") as fh:
        fh.write(b"not a parquet file")
    report = jobs.member_growth_report(spark, sf0001, "2015-12-14")
    out = write_reports(spark, {"member_report": report}, base, RUN)
    assert out.first().rows_written == 7
    assert read_report(spark, base, "member_report", RUN).count() == 7


def test_missing_column_stops_weekly_run(spark, sf0001):
    broken = tempfile.mkdtemp(prefix="broken-")
    for name in ("loyalty_member", "mall", "shop", "shop_category", "contract", "contract_shop_mapping",
                 "point_issue", "coupon"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.parquet(os.path.join(broken, name))
    spark.read.parquet(os.path.join(sf0001, "purchase.parquet")).drop("invoice_original_amount") \
        .write.parquet(os.path.join(broken, "purchase"))
    out = tempfile.mkdtemp(prefix="weekly-")
    with pytest.raises(SchemaError):
        jobs.weekly_loyalty_reports(spark, broken, run_date=RUN, out_dir=out)
    assert os.listdir(out) == []


def test_history_dedup_is_idempotent(spark, sf0001):
    target = os.path.join(tempfile.mkdtemp(prefix="history-"), "purchase_history")
    purchase = LoyaltyTables.from_folder(spark, sf0001).purchase
    first = purchase_history_dedup(spark, purchase.limit(500), target).count()
    full = purchase_history_dedup(spark, purchase, target).count()
    again = purchase_history_dedup(spark, purchase, target).count()
    assert first <= full == again == purchase.distinct().count()


def test_tenant_report_from_maintained_history(spark, sf001):
    from mallpulse.plans.tenant import tenant_report
    target = os.path.join(tempfile.mkdtemp(prefix="history-report-"), "purchase_history")
    tables = LoyaltyTables.from_folder(spark, sf001)
    history = purchase_history_dedup(spark, tables.purchase, target)
    end = dt.date(2015, 12, 14)
    for monthly in (False, True):
        direct = tenant_report(tables, end, monthly=monthly).collect()
        stored = tenant_report(tables, end, monthly=monthly, history=history).collect()
        assert [tuple(r) for r in stored] == [tuple(r) for r in direct]


def test_tenant_job_with_history_dir(spark, sf0001):
    target = os.path.join(tempfile.mkdtemp(prefix="history-job-"), "purchase_history")
    jobs.purchase_history_dedup(spark, sf0001, history_dir=target).count()
    direct = jobs.tenant_report(spark, sf0001, "2015-12-14").collect()
    stored = jobs.tenant_report(spark, sf0001, "2015-12-14", history_dir=target).collect()
    assert [tuple(r) for r in stored] == [tuple(r) for r in direct]


def test_missing_column_is_reported_by_every_job(spark, sf0001):
    broken = tempfile.mkdtemp(prefix="broken-fast-")
    spark.read.parquet(os.path.join(sf0001, "purchase.parquet")).drop("sales_settlement_amount") \
        .write.parquet(os.path.join(broken, "purchase"))
    with pytest.raises(SchemaError):
        LoyaltyTables.from_folder(spark, broken).purchase


def test_size_check_bounds_bytes(spark, sf0001):
    tables = LoyaltyTables.from_folder(spark, sf0001)
    assert tables.is_small("shop")
    tight = LoyaltyTables.from_folder(spark, sf0001)
    tight.broadcast_max_bytes = 1
    assert not tight.is_small("shop")


def test_history_takes_no_new_rows_and_keeps_one_staging_folder(spark, sf0001, tmp_path):
    purchase = jobs._tables(spark, sf0001).purchase
    history = str(tmp_path / "history")
    empty = purchase.where("false")
    assert purchase_history_dedup(spark, empty, history).count() == 0
    first = purchase_history_dedup(spark, purchase, history).count()
    months = sorted(os.listdir(history))
    assert purchase_history_dedup(spark, purchase, history).count() == first == purchase.distinct().count()
    assert purchase_history_dedup(spark, empty, history).count() == first
    assert sorted(os.listdir(history)) == months


def test_a_snapshot_is_read_back_by_address(spark, sf0001, tmp_path):
    counts = {r["table_name"]: r["row_count"] for r in jobs.source_table_snapshot(spark, sf0001, "2016-01-01", str(tmp_path)).collect()}
    folder = f"file://{tmp_path}/snapshot_date=2016-01-01"
    tables = jobs._tables(spark, folder)
    assert all(tables.table(name).count() == n for name, n in counts.items())
    assert spark.read.parquet(f"{folder}/complete").count() == len(counts)


def test_spreadsheet_csv(spark, sf0001):
    base = tempfile.mkdtemp(prefix="spreadsheet-")
    schema = jobs.mall_sales_report(spark, sf0001, "2015-12-14").schema
    # Mall names made up to hold everything that a CSV file could garble.
    names = ["", "0", " 南京商场 ", 'Say "hi", twice', "back\\slash", "two\nlines", "mall 🛍", "\\N", "trail\\", "a\r\nb"]
    rows = [(name, n, Decimal("0.00"), 0, 0.0, -n, n) for n, name in enumerate(names)]
    made_up = spark.createDataFrame(rows, schema)
    back = write_spreadsheet_csv(made_up, base, "sales_report", RUN, order="mall_name")
    assert back.dtypes == made_up.dtypes and sorted(map(tuple, back.collect())) == sorted(rows)

    files = [name for name in os.listdir(report_path(base, "sales_report", RUN)) if name.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(report_path(base, "sales_report", RUN), files[0]), encoding="utf-8") as file:
        assert file.readline() == "﻿" + ",".join(schema.names) + "\n"

    later = RUN + dt.timedelta(days=7)
    write_spreadsheet_csv(made_up, base, "sales_report", later, order="mall_name")
    empty = write_spreadsheet_csv(made_up.where("false"), base, "sales_report", later, order="mall_name")
    assert empty.collect() == []
    files = [name for name in os.listdir(report_path(base, "sales_report", later)) if name.endswith(".csv")]
    with open(os.path.join(report_path(base, "sales_report", later), files[0]), encoding="utf-8") as file:
        assert file.read() == "﻿" + ",".join(schema.names) + "\n"
    assert back.count() == len(rows)  # the other date is unchanged
