"""Late sales behind changed reports."""

import datetime as dt
from decimal import Decimal

from mallpulse.plans.corrections import late_sales, report_corrections
from mallpulse.sources import LoyaltyTables
from mallpulse.sources.schemas import SCHEMAS

ENDS = [dt.date(2015, 1, day) for day in (8, 15, 22)]


def tables(spark, sales):
    """One mall with one shop; ``sales`` are pairs of a time of sale and a delay in days, made up for the test."""
    rows = [{"sales_id": n, "shop_id": 1, "member_id": n, "transaction_datetime": sold, "created_datetime": sold + dt.timedelta(days=delay), "invoice_original_amount": Decimal(5),
             "sales_settlement_amount": Decimal(4), "invoice_no": None} for n, (sold, delay) in enumerate(sales)]
    frames = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("loyalty_member", "point_issue")}
    frames["shop"] = spark.sql("SELECT 1L shop_id, 'a' shop_code, 'a' name_sc, 2L mall_id, 3L category_id")
    frames["mall"] = spark.sql("SELECT 2L mall_id, 'Riverside' name_sc, 1 is_mall")
    return LoyaltyTables.from_frames(spark, {**frames, "purchase": spark.createDataFrame(rows, SCHEMAS["purchase"])})


def test_a_sale_that_arrives_two_weeks_late(spark):
    given = tables(spark, [(dt.datetime(2015, 1, 2), 0), (dt.datetime(2015, 1, 3), 12), (dt.datetime(2015, 1, 10), 1), (dt.datetime(2015, 1, 20), 0)])
    found = {(row["end_date"].day, row["figure"]): (row["published"], row["revised"]) for row in report_corrections(given, ENDS).collect()}
    assert found == {(8, "n_uniq_member"): (1, 2), (8, "total_purchase"): (4, 8), (8, "n_transaction"): (1, 2), (8, "cum_unique_purchaser"): (1, 2)}
    assert [(row["end_date"].day, row["sales_id"]) for row in late_sales(given, ENDS).collect()] == [(8, 1)]


def test_buyers_missing_from_later_reports_too(spark):
    given = tables(spark, [(dt.datetime(2015, 1, 2), 0), (dt.datetime(2014, 12, 3), 45), (dt.datetime(2015, 1, 10), 1), (dt.datetime(2015, 1, 20), 0)])
    found = {(row["end_date"].day, row["figure"]): (row["published"], row["revised"]) for row in report_corrections(given, ENDS).collect()}
    assert found == {(8, "cum_unique_purchaser"): (1, 2), (15, "cum_unique_purchaser"): (2, 3)}
    assert sorted((row["end_date"].day, row["sales_id"]) for row in late_sales(given, ENDS).collect()) == [(8, 1), (15, 1)]


def test_nothing_late(spark):
    given = tables(spark, [(dt.datetime(2015, 1, day), 0.5) for day in range(1, 22)])
    assert report_corrections(given, ENDS).count() == 0 and late_sales(given, ENDS).count() == 0
