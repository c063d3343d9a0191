"""Customer views and data checks on a few sales whose results are worked out by hand.

All members, shops, sales, points and coupons are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from mallpulse.plans import customers
from mallpulse.plans.diagnostics import input_quality_checks, orphan_sales, tenant_report_absent_shops
from mallpulse.sources import SCHEMAS, LoyaltyTables


def day(text):
    return dt.datetime.fromisoformat(text)


def sale(sales_id, shop, member, when, paid, invoice=1):
    time = day(when) if when else None
    return {"sales_id": sales_id, "shop_id": shop, "member_id": member, "transaction_datetime": time,
            "invoice_original_amount": Decimal(invoice), "sales_settlement_amount": Decimal(paid),
            "invoice_no": None, "created_datetime": time or day("2015-03-01")}


SALES = [
    sale(1, 10, 1, "2015-01-05", 10), sale(1, 10, 1, "2015-01-05", 10),  # delivered twice
    sale(2, 20, 1, "2015-02-05", 20), sale(3, 10, 2, "2015-02-06", 30), sale(4, 20, 2, "2015-02-07", 40),
    sale(5, 10, 3, "2015-02-08", 50),     # frozen member
    sale(6, 77, 9, "2015-02-09", 60),     # unknown shop and member
    sale(7, 10, None, "2015-02-10", 70), sale(8, 10, 2, None, 80), sale(9, 10, 2, "2015-02-11", 90, invoice=0),
]
ROWS = {
    "loyalty_member": [(1, "08", "2015-01-01 10:00:00", 0), (2, "08", "2015-01-31 10:00:00", None), (3, "08", "2015-01-02 10:00:00", 1), (4, "03", "", 0)],
    "mall": [(1, "A", 1)], "shop_category": [(1, "Food")],
    "shop": [(10, "S10", "Books", 1, 1), (20, "S20", "Deli", 1, 1)],
    "contract": [(1, 0, 0)], "contract_shop_mapping": [(1, 10)],
    "purchase": [tuple(row[f.name] for f in SCHEMAS["purchase"].fields) for row in SALES],
}
POINTS = [{"sales_id": 1, "member_id": 1, "created_datetime": day("2015-03-01"), "point": 5, "issue_type": "purchase"}] * 2 + [
    {"sales_id": 99, "member_id": 1, "created_datetime": day("2015-03-01"), "point": 5, "issue_type": "purchase"}]
COUPONS = [{"coupon_id": n, "member_id": 1, "coupon_type": "cash", "coupon_value": Decimal(5), "issued_datetime": day("2015-01-02"),
            "redeem_sales_id": on, "coupon_redeem_datetime": when} for n, on, when in [(1, 1, day("2015-01-05")), (2, 1, day("2015-01-05")), (3, None, None)]]


@pytest.fixture(scope="module")
def tables(spark):
    rows = {**ROWS, **{name: [tuple(row[f.name] for f in SCHEMAS[name].fields) for row in made]
                       for name, made in (("point_issue", POINTS), ("coupon", COUPONS))}}
    return LoyaltyTables.from_frames(spark, {name: spark.createDataFrame(made, SCHEMAS[name]) for name, made in rows.items()})


def collected(df):
    return sorted(tuple(row) for row in df.collect())


def test_scores(tables):
    assert [(r[0], r[2], r[3], *r[4:]) for r in collected(customers.member_rfm_scores(tables))] == [
        (1, 2, Decimal(30), 1, 2, 1), (2, 2, Decimal(70), 2, 2, 4), (9, 1, Decimal(60), 4, 1, 2)]


def test_shared_buyers(tables):
    assert collected(customers.shop_shared_buyers(tables)) == [(10, 20, 2, 2, 2)]


def test_points_coverage(tables):
    january, february = dt.date(2015, 1, 1), dt.date(2015, 2, 1)
    assert collected(customers.shop_points_coverage(tables)) == [
        (10, january, 1, 1, 10), (10, february, 1, 0, 0), (20, february, 2, 0, 0), (77, february, 1, 0, 0)]


def test_coupon_campaign(tables):
    assert collected(customers.coupon_campaign_results(tables)) == [("cash", dt.date(2015, 1, 1), 3, 2, Decimal(10), 1, Decimal(10))]


def test_retention(tables):
    january = dt.date(2015, 1, 1)
    assert collected(customers.signup_cohort_retention(tables)) == [("08", january, 0, 3, 1, Decimal(10)), ("08", january, 1, 3, 2, Decimal(90))]


def test_data_checks(tables):
    failed = {(r.table_name, r.check): r.failed_rows for r in input_quality_checks(tables).collect() if r.failed_rows}
    assert failed == {
        ("purchase", "repeated_row"): 1, ("purchase", "unknown_shop"): 1, ("purchase", "unknown_member"): 1, ("purchase", "no_member"): 1,
        ("purchase", "non_positive_invoice"): 1, ("purchase", "no_time"): 1, ("point_issue", "repeated_row"): 1,
        ("point_issue", "unknown_sale"): 1, ("loyalty_member", "bad_signup_time"): 1}
    assert collected(orphan_sales(tables)) == [(6, 77, 9, day("2015-02-09"), True, True)]
    assert collected(tenant_report_absent_shops(tables, dt.date(2015, 3, 1))) == [(20, "no_active_contract", 2)]


def test_empty_tables(spark):
    empty = LoyaltyTables.from_frames(spark, {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()})
    for view in (customers.member_rfm_scores, customers.shop_shared_buyers, customers.shop_points_coverage,
                 customers.coupon_campaign_results, customers.signup_cohort_retention):
        assert view(empty).collect() == []
