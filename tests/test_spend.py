"""Typical spend from merged summaries, and days out of the ordinary."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from mallpulse import jobs
from mallpulse.plans.spend import unusual_shop_days
from mallpulse.sources import LoyaltyTables
from mallpulse.sources.schemas import SCHEMAS

from .compare import duck

AMOUNTS = """
SELECT DISTINCT p.*, s.mall_id FROM purchase p JOIN shop s USING (shop_id) JOIN mall m ON m.mall_id = s.mall_id
WHERE p.invoice_original_amount > 0 AND p.transaction_datetime IS NOT NULL AND p.sales_settlement_amount IS NOT NULL AND shop_id NOT IN (49, 58, 160, 161)
  AND NOT EXISTS (SELECT 1 FROM loyalty_member l WHERE l.member_id = p.member_id AND l.status <> 0)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_stay_within_their_error(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    amounts = defaultdict(list)
    for shop, mall, when, amount in duck(path).execute(f"SELECT shop_id, mall_id, transaction_datetime, sales_settlement_amount FROM ({AMOUNTS})").fetchall():
        for place in (("shop", shop), ("mall", mall)):
            amounts[*place, when.date().replace(day=1)].append(amount)
            amounts[*place, None].append(amount)
    rows = jobs.spend_quantiles(spark, path).collect()
    assert {tuple(row)[:3] for row in rows} == set(amounts) and len(rows) == len(amounts)
    for row in rows:
        paid = amounts[tuple(row)[:3]]
        assert row["sales"] == len(paid) and row["median_spend"] <= row["top_tenth_spend"]
        for share, value in ((0.5, row["median_spend"]), (0.9, row["top_tenth_spend"])):
            assert value in paid
            assert sum(a < value for a in paid) <= (share + 0.02) * len(paid) and sum(a <= value for a in paid) >= (share - 0.02) * len(paid)


def test_unusual_days(spark):
    """A shop sells 10 a day, made up for the test, then 35 once, and later nothing at all."""
    start = dt.datetime(2015, 1, 5, 12)
    sales = [(start + dt.timedelta(days=n), 35 if n == 70 else 10, 1) for n in range(100)] + [(start + dt.timedelta(days=150), 1, 2)]
    rows = [(n, shop, None, day, Decimal(paid), Decimal(paid), None, day) for n, (day, paid, shop) in enumerate(sales)]
    columns = ["sales_id", "shop_id", "member_id", "transaction_datetime", "invoice_original_amount", "sales_settlement_amount", "invoice_no", "created_datetime"]
    purchase = spark.createDataFrame(rows, ", ".join(f"{c} {SCHEMAS['purchase'][c].dataType.simpleString()}" for c in columns))
    member = spark.createDataFrame([], SCHEMAS["loyalty_member"])
    found = unusual_shop_days(LoyaltyTables.from_frames(spark, {"purchase": purchase.unionByName(purchase), "loyalty_member": member})).collect()
    high = [row for row in found if row["direction"] == "high"]
    assert [(row["sale_date"], row["amount"], row["usual_amount"]) for row in high] == [((start + dt.timedelta(days=70)).date(), 35, 10)]
    # After it stops, each weekday is low until half of the eight weeks before it had no sales.
    low = sorted(row["sale_date"] for row in found if row["direction"] == "low")
    assert low[0] == (start + dt.timedelta(days=100)).date() and len(low) == 7 * 5
    assert all(row["shop_id"] == 1 for row in found)
