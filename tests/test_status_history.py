"""Statuses as they were: periods from successive snapshots, and the sales they decide."""

import datetime as dt
from decimal import Decimal

import pytest

from mallpulse.plans.status_history import compared, sales_by_status_then, status_periods, take_snapshot
from mallpulse.sources.schemas import SCHEMAS

DAYS = [dt.date(2015, month, 15) for month in (1, 2, 3)]
SNAPSHOTS = [[(1, 0), (2, 1), (3, None)], [(1, 1), (2, 1), (4, 2)], [(1, 0), (2, 0), (3, 1), (4, 2)]]


@pytest.fixture
def store(spark, tmp_path):
    path = str(tmp_path / "statuses")
    for day, rows in zip(DAYS, SNAPSHOTS, strict=True):
        take_snapshot(spark, path, spark.createDataFrame(rows, "member_id long, status int"), day)
    return path


def test_periods(spark, store):
    first, second, third = DAYS
    expected = {(1, 0, None, second), (1, 1, second, third), (1, 0, third, None), (2, 1, None, third), (2, 0, third, None),
                (3, None, None, third), (3, 1, third, None), (4, 2, second, None)}
    assert {tuple(row) for row in status_periods(spark, store).collect()} == expected
    take_snapshot(spark, store, spark.createDataFrame(SNAPSHOTS[2], "member_id long, status int"), third)
    assert {tuple(row) for row in status_periods(spark, store).collect()} == expected
    with pytest.raises(ValueError):
        take_snapshot(spark, store, spark.createDataFrame(SNAPSHOTS[0], "member_id long, status int"), first)


def test_later_snapshots_change_no_earlier_sale(spark, store):
    sold = [(1, dt.datetime(2015, 1, 1)), (1, dt.datetime(2015, 2, 14, 23)), (1, dt.datetime(2015, 2, 15)), (1, dt.datetime(2015, 3, 15)), (2, dt.datetime(2014, 5, 1)),
            (3, dt.datetime(2015, 3, 1)), (3, dt.datetime(2015, 3, 20)), (4, dt.datetime(2015, 1, 20)), (None, dt.datetime(2015, 2, 20)), (99, dt.datetime(2015, 2, 20))]
    rows = [{"sales_id": n, "shop_id": 7, "member_id": member, "transaction_datetime": when, "created_datetime": when, "invoice_original_amount": Decimal(1),
             "sales_settlement_amount": None if member == 99 else Decimal(2), "invoice_no": None} for n, (member, when) in enumerate(sold)]
    purchase = spark.createDataFrame(rows * 2, SCHEMAS["purchase"])
    counted = lambda: {row["sale_month"]: tuple(row)[2:] for row in sales_by_status_then(purchase, status_periods(spark, store)).collect()}
    before = counted()
    assert before == {dt.date(2015, 1, 1): (2, 4, 2), dt.date(2015, 2, 1): (2, 4, 3), dt.date(2015, 3, 1): (2, 4, 2)}
    take_snapshot(spark, store, spark.createDataFrame([(n, 1) for n in range(1, 5)], "member_id long, status int"), dt.date(2015, 4, 15))
    assert counted() == before


def test_members_are_compared_without_a_broadcast(spark):
    before, now = spark.range(9).selectExpr("id as member_id", "0 as old_status", "true as known"), spark.range(9).selectExpr("id as member_id", "1 as status")
    for both in (compared(before, now), compared(before, now).where("known and status != old_status")):
        assert "Broadcast" not in both._jdf.queryExecution().executedPlan().toString() and both.count() == 9


def test_no_snapshot(spark, tmp_path):
    assert status_periods(spark, str(tmp_path / "none")).count() == 0
