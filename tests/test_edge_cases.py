"""The reports on small hand-built tables whose every row is a boundary or an odd case.

The period is the week [2015-12-07, 2015-12-14) with the programme's own settings. All
members, shops, sales, points and coupons below are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from mallpulse.config import Period
from mallpulse.operators.coupons import redeemed_sales_ids, without_coupon_sales
from mallpulse.operators.points import duplicate_point_issues, point_issues
from mallpulse.plans.backfill import shop_weekly_kpis
from mallpulse.plans.diagnostics import coupon_sales_share, unattached_point_issues, window_duplicate_sales
from mallpulse.plans.mall_sales import mall_sales_report, report_shops
from mallpulse.plans.member_growth import channel_conversion, member_growth_report
from mallpulse.plans.tenant import tenant_mall_totals, tenant_report
from mallpulse.operators.sales import window_sales_at_shops
from mallpulse.sources import SCHEMAS, LoyaltyTables

END = dt.date(2015, 12, 14)


def ts(text):
    return dt.datetime.fromisoformat(text)


def d(x):
    return Decimal(str(x)).quantize(Decimal("0.01")) if x is not None else None


MEMBERS = [
    (1, "08", "2015-11-30 10:00:00", 0),      # history only
    (2, "08", "2015-12-07 00:00:00", 0),      # exactly on the window start
    (3, "08", "2015-12-09 23:59:59", 1),      # frozen, still a sign-up
    (4, "03", "2015-12-13 12:00:00", None),   # NULL status is not frozen
    (5, "03", "2015-12-14 00:00:00", 0),      # exactly on the end
    (6, "09", "2015-10-01 08:00:00", 2),      # channel without a sign-up in the window
    (7, "01", "2015-12-08 09:00:00", 0),      # unlisted channel
    (8, "02", "2015-12-09 09:00:00", 0),      # first sign-up inside the window
    (9, "08", "2015-12-30 10:00:00", 0),      # after the window
    (10, "08", "0000-00-00 00:00:00", 0),     # unreadable time
    (11, " 03", "2015-12-08 10:00:00", 0),    # misspelt channel
]
MALLS = [(1, "A", 1), (2, "B", 1), (3, "C", 0), (4, "A", 0)]
CATEGORIES = [(1, "Food"), (2, "Retail")]
SHOPS = [
    (10, "S10", "Books", 1, 2), (144, "S144", "Cafe", 1, 1), (20, "S20", "Deli", 2, 1),
    (21, "S21", None, 2, 1), (22, "S22", "Gym", 2, 2), (30, "S30", "Kiosk", 3, 2),
    (40, "S40", "Stall", 4, 1), (49, "S49", "Desk", 1, 2),
]
CONTRACTS = [(1, 0, 0), (2, 1, 0), (3, 4, 0), (4, 9, 0), (5, 2, 1), (6, None, 0)]
MAPPING = [(1, 10), (2, 10), (3, 144), (4, 20), (6, 21), (5, 22), (1, 30), (1, 40), (1, 49)]
ARRIVED = "2015-12-20 00:00:00"
SALES = [
    (1, 10, 1, "2015-10-15 12:00:00", 100, 90),
    (1, 10, 1, "2015-10-15 12:00:00", 100, 90),    # exact duplicate in history
    (2, 10, 1, "2015-12-07 00:00:00", 50, 50),     # exactly on start
    (3, 10, 2, "2015-12-10 10:00:00", 30, None),   # NULL amount
    (4, 10, None, "2015-12-11 10:00:00", 20, 20),  # no card
    (5, 10, 2, "2015-12-14 00:00:00", 70, 70),     # exactly on end
    (6, 10, 2, "2015-12-08 10:00:00", 0, 5),       # zero invoice
    (7, 10, 3, "2015-12-08 10:00:00", 40, 40),     # frozen member
    (8, 144, 3, "2015-12-08 11:00:00", 200, 180),  # frozen, added back by the correction rule
    (9, 144, 3, "2015-12-12 00:00:00", 60, 60),    # frozen, just past the correction range
    (10, 144, 4, "2015-12-13 13:00:00", 10, 10),
    (10, 144, 4, "2015-12-13 13:00:00", 10, 10),   # exact duplicate in the window
    (11, 20, 2, "2015-11-20 10:00:00", 80, 80),
    (12, 30, 1, "2015-12-09 10:00:00", 25, 25),    # no points
    (13, 49, 1, "2015-12-09 10:00:00", 500, 500),  # service point
    (14, 40, 8, "2015-12-09 15:00:00", 15, 15),    # site sharing a name
]
POINTS = [
    (2, 1, "2015-12-07 00:05:00", 5, "purchase"),
    (2, 1, "2015-12-08 00:05:00", 2, "bonus"),      # second credit for one sale
    (3, 2, "2015-12-14 00:00:00", 3, "purchase"),   # credited after the window
    (1, 1, "2015-12-09 00:00:00", 9, "purchase"),   # its sale is before the window
    (10, 4, "2015-12-13 13:01:00", 1, "purchase"),  # matches both copies of sale 10
    (4, 3, "2015-12-11 10:01:00", 7, "purchase"),   # frozen member on the point row
]
COUPONS = [
    (1, 1, "cash", d(5), ts("2015-12-01 00:00:00"), 2, ts("2015-12-07 00:00:00")),
    (2, 2, "cash", None, ts("2015-11-01 00:00:00"), 3, ts("2015-12-01 00:00:00")),
    (3, 3, "gift", d(1), ts("2015-12-01 00:00:00"), None, ts("2015-12-08 00:00:00")),
]


@pytest.fixture(scope="module")
def tables(spark):
    frames = {
        "loyalty_member": spark.createDataFrame(MEMBERS, SCHEMAS["loyalty_member"]),
        "mall": spark.createDataFrame(MALLS, SCHEMAS["mall"]),
        "shop_category": spark.createDataFrame(CATEGORIES, SCHEMAS["shop_category"]),
        "shop": spark.createDataFrame(SHOPS, SCHEMAS["shop"]),
        "contract": spark.createDataFrame(CONTRACTS, SCHEMAS["contract"]),
        "contract_shop_mapping": spark.createDataFrame(MAPPING, SCHEMAS["contract_shop_mapping"]),
        "purchase": spark.createDataFrame(
            [(s, sh, m, ts(t), d(a), d(b), None, ts(ARRIVED)) for s, sh, m, t, a, b in SALES],
            SCHEMAS["purchase"]),
        "point_issue": spark.createDataFrame(
            [(s, m, ts(t), p, k) for s, m, t, p, k in POINTS], SCHEMAS["point_issue"]),
        "coupon": spark.createDataFrame(COUPONS, SCHEMAS["coupon"]),
    }
    return LoyaltyTables.from_frames(spark, frames)


def test_member_growth(tables):
    rows = [tuple(r) for r in member_growth_report(tables, END).collect()]
    assert [r[0] for r in rows] == [dt.date(2015, 12, 7) + dt.timedelta(days=i) for i in range(7)]
    hq = [(r[1], r[2]) for r in rows]
    assert hq == [(1, 2), (0, 2), (1, 3), (0, 3), (0, 3), (0, 3), (0, 3)]
    rh = [(r[3], r[4]) for r in rows]
    assert rh == [(0, 0)] * 6 + [(1, 1)]
    assert [r[6] for r in rows] == [1] * 7           # itiandi all-time
    assert [(r[7], r[8]) for r in rows][2] == (1, 1)  # tpq on 2015-12-09
    assert all(r[9:] == (0, 0, 0, 0) for r in rows)   # fstd and cqtd have no members


def test_mall_sales(tables):
    rows = {r.mall_name: r for r in mall_sales_report(tables, END).collect()}
    assert set(rows) == {"A", "B", "C"}
    a = rows["A"]
    assert (a.n_uniq_member, a.total_purchase, a.n_transaction, a.total_point_issue,
            a.cum_unique_purchaser) == (4, d(105), 6, 9, 4)
    assert a.avg_transaction_amount == pytest.approx(17.5)
    b = rows["B"]
    assert (b.n_uniq_member, b.total_purchase, b.n_transaction, b.avg_transaction_amount,
            b.total_point_issue, b.cum_unique_purchaser) == (0, d(0), 0, 0.0, 0, 1)
    c = rows["C"]
    assert (c.n_uniq_member, c.total_purchase, c.n_transaction, c.total_point_issue,
            c.cum_unique_purchaser) == (1, d(25), 1, 0, 1)


def test_mall_sales_empty_window_and_no_points(tables):
    assert mall_sales_report(tables, dt.date(2016, 2, 13)).count() == 0
    rows = mall_sales_report(tables, dt.date(2015, 10, 16)).collect()
    assert [tuple(r) for r in rows] == [("A", 1, d(180), 2, 90.0, 0, 1)]


def test_tenant_report(tables):
    rows = tenant_report(tables, END).collect()
    got = [(r.mall_name, r.shop_id, r.shop_name, r.contract_type, r.category_sc,
            r.last_unique_purchaser, r.current_unique_purchaser, r.cum_unique_purchaser,
            r.last_amount, r.current_amount, r.cum_amount,
            r.last_transactions, r.current_transactions, r.cum_transactions,
            round(r.last_avg_amount, 4), round(r.cum_avg_amount, 4)) for r in rows]
    assert got == [
        ("A", 10, "Books", "优惠券", "Retail", 1, 2, 2, d(90), d(70), d(160), 1, 3, 4, 90.0, 40.0),
        ("A", 10, "Books", "积分", "Retail", 1, 2, 2, d(90), d(70), d(160), 1, 3, 4, 90.0, 40.0),
        ("A", 144, "Cafe", "非合作", "Food", 1, 1, 2, d(180), d(20), d(190), 1, 2, 2, 180.0, 95.0),
        ("B", 20, "Deli", "9", "Food", 1, 0, 1, d(80), d(0), d(80), 1, 0, 1, 80.0, 80.0),
        ("B", 21, "0", "0", "Food", 0, 0, 0, d(0), d(0), d(0), 0, 0, 0, 0.0, 0.0),
    ]
    first = rows[0]
    assert (first.filler1, first.current_week_start, first.current_week_end, first.last_month_start,
            first.last_month_end, first.current_month_start, first.current_month_end) == (
        "", "2015-12-07", "2015-12-14", "2015-11-01", "2015-12-01", "2015-12-01", "2015-12-14")


def test_tenant_history_with_corrections(tables):
    later = {r.shop_id: r for r in tenant_report(tables, dt.date(2016, 2, 13)).collect()}
    assert (later[144].last_amount, later[144].cum_amount, later[144].current_transactions) == (
        d(190), d(190), 0)
    before = {r.shop_id: r for r in tenant_report(tables, dt.date(2015, 11, 1)).collect()}
    assert before[144].last_amount == before[144].cum_amount == d(180)


def test_duplicate_points_and_coupons(tables):
    start = END - dt.timedelta(days=7)
    dups = duplicate_point_issues(point_issues(tables.point_issue, tables.members, start, END)).collect()
    assert [tuple(r) for r in dups] == [(2, 2)]
    sales = window_sales_at_shops(tables.purchase, tables.members, report_shops(tables, tables_settings()),
                                  start, END)
    kept = without_coupon_sales(sales, redeemed_sales_ids(tables.coupon, start, END))
    assert sorted(r.sales_id for r in kept.collect()) == [3, 4, 10, 10, 12, 14]


def test_checks_of_the_window(tables):
    assert [tuple(r) for r in window_duplicate_sales(tables, END).collect()] == [(144, 1, d(10))]
    assert [tuple(r) for r in unattached_point_issues(tables, END).collect()] == [("purchase", 1, 9)]
    assert sorted(tuple(r) for r in coupon_sales_share(tables, END).collect()) == [
        ("A", 1, d(50), 5, d(55)), ("C", 0, d(0), 1, d(25))]


def test_shop_weeks(tables):
    rows = sorted((r.shop_id, r.week_start.isoformat(), r.buyers, r.amount, r.transactions)
                  for r in shop_weekly_kpis(tables, END).collect())
    assert rows == [
        (10, "2015-10-12", 1, d(180), 2), (10, "2015-12-07", 2, d(70), 3), (10, "2015-12-14", 1, d(70), 1),
        (20, "2015-11-16", 1, d(80), 1), (30, "2015-12-07", 1, d(25), 1), (40, "2015-12-07", 1, d(15), 1),
        (49, "2015-12-07", 1, d(500), 1), (144, "2015-12-07", 1, d(20), 2)]


def test_channel_conversion(tables):
    rows = channel_conversion(tables, END).collect()
    assert len(rows) == 7 * len(tables_settings().channel_codes)
    assert sorted((r.member_source, r.mydate.day, r.new_members, r.buying_members) for r in rows if r.new_members) == [
        ("02", 9, 1, 1), ("03", 13, 1, 1), ("08", 7, 1, 1), ("08", 9, 1, 0)]
    assert not any(r.buying_members for r in rows if not r.new_members)


def test_tenant_totals_count_each_shop_once(tables):
    assert sorted(tuple(r) for r in tenant_mall_totals(tables, END).collect()) == [
        ("A", 2, 2, d(270), d(90), d(350), 2, 5, 6), ("B", 2, 0, d(80), d(0), d(80), 1, 0, 1)]


def tables_settings():
    from mallpulse.config import DEFAULT_SETTINGS
    return DEFAULT_SETTINGS


@pytest.mark.parametrize("end,days,week_start,last_start,last_end", [
    ("2015-12-14", 7, "2015-12-07", "2015-11-01", "2015-12-01"),
    ("2016-02-13", 7, "2016-02-06", "2016-01-01", "2016-02-01"),
    ("2016-02-08", 7, "2016-02-01", "2016-01-01", "2016-02-01"),
    ("2016-03-03", 7, "2016-02-25", "2016-02-01", "2016-02-25"),
    ("2016-03-01", 7, "2016-02-23", "2016-02-01", "2016-02-23"),
    ("2016-01-04", 7, "2015-12-28", "2015-12-01", "2015-12-28"),
    ("2016-02-13", 365, "2015-02-13", "2015-01-01", "2015-02-01"),
    ("1998-06-15", 7, "1998-06-08", "1998-05-01", "1998-06-01"),
])
def test_period_labels(end, days, week_start, last_start, last_end):
    labels = {k: v.isoformat() for k, v in Period(end, days).labels().items()}
    assert labels["current_week_start"] == week_start
    assert labels["last_month_start"] == last_start
    assert labels["last_month_end"] == labels["current_month_start"] == last_end
    assert labels["current_week_end"] == labels["current_month_end"] == Period(end, days).end.isoformat()


def test_period_rejects_bad_length():
    with pytest.raises(ValueError):
        Period("2015-12-14", 0)
