"""What members do next: orders of shop visits, shops to offer, and who comes back."""

import datetime as dt
import itertools
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from mallpulse.plans.return_forecast import member_return_forecast
from mallpulse.plans.shop_offers import member_shop_offers, offers_from_joins, offers_from_table
from mallpulse.plans.visit_sequences import visit_sequences
from mallpulse.sources import LoyaltyTables
from mallpulse.sources.schemas import SCHEMAS

from .compare import duck

START = dt.datetime(2016, 1, 1, 10)


def tables_of(spark, sales, frozen=()):
    """Tables with the given sales, as ``(member, shop, time)``, made up for the test."""
    rows = [(n, shop, member, time, Decimal(10), Decimal(10), None, time) for n, (member, shop, time) in enumerate(sales)]
    members = [(member, "08", None, 1) for member in frozen]
    frames = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("shop", "mall")}

    def frame(name, rows, columns):
        return spark.createDataFrame(rows, ", ".join(f"{c} {SCHEMAS[name][c].dataType.simpleString()}" for c in columns))

    frames["purchase"] = frame("purchase", rows, ["sales_id", "shop_id", "member_id", "transaction_datetime", "invoice_original_amount",
                                                  "sales_settlement_amount", "invoice_no", "created_datetime"])
    frames["loyalty_member"] = frame("loyalty_member", members, ["member_id", "member_source", "created_datetime", "status"])
    return LoyaltyTables.from_frames(spark, frames)


def sequences_by_hand(sales, share):
    """Every order of shops tried on every member, one visit after the other."""
    visits = defaultdict(set)
    for member, shop, time in sales:
        visits[member].add((time, shop))
    followers = Counter()
    for seen in visits.values():
        shops = {shop for _, shop in seen}
        for length in range(2, len(shops) + 1):
            for order in itertools.permutations(shops, length):
                last = dt.datetime.min
                for shop in order:
                    last = min((time for time, s in seen if s == shop and time > last), default=None)
                    if last is None:
                        break
                followers[order] += last is not None
    return {order: n for order, n in followers.items() if n and n >= Decimal(share) * len(visits)}


@pytest.mark.parametrize("seed,share", [(1, "0.2"), (2, "0.3")])
def test_sequences_match_every_order_tried(spark, seed, share):
    """Visits fall on few hours of few days, so many coincide or share a day; one card makes a third of them."""
    rng = random.Random(seed)
    sales = [(rng.choice([0, rng.randrange(1, 12), rng.randrange(1, 12)]), rng.randrange(1, 6),
              START + dt.timedelta(days=rng.randrange(4), hours=rng.randrange(3))) for _ in range(150)]
    ignored = [(99, shop, START + dt.timedelta(hours=shop)) for shop in range(1, 6)]
    points_desk = [(1, 49, START), (None, 1, START), (None, 2, START + dt.timedelta(days=1))]
    found = visit_sequences(tables_of(spark, sales + sales[:40] + ignored + points_desk, frozen=[99]), share).collect()
    expected = sequences_by_hand(sales, share)
    assert {tuple(row["shops"]): row["members"] for row in found} == expected and len(found) == len(expected)
    assert max(map(len, expected)) > 2


def test_without_sales(spark):
    tables = tables_of(spark, [])
    assert visit_sequences(tables).collect() == []
    assert member_shop_offers(tables).collect() == []
    assert member_return_forecast(tables, dt.date(2016, 10, 1)).collect() == []
    with pytest.raises(ValueError):
        visit_sequences(tables, 0)


def test_offers_take_no_row_per_member_and_pair_of_shops(spark):
    likeness = [(1, 2, 50), (2, 1, 50), (1, 3, 50), (3, 1, 50), (2, 3, 0), (3, 2, 0), (3, 4, 7), (4, 3, 7)]
    members = spark.createDataFrame([(10, [1]), (11, [1, 2]), (12, [3]), (13, [9]), (14, [1, 2, 3, 4]), (15, [2, 4])], "member_id long, shops array<long>")
    pairs = spark.createDataFrame(likeness, "shop_id long, other_id long, likeness long")
    expected = [(10, 1, 2, 50), (10, 2, 3, 50), (11, 1, 3, 50), (12, 1, 1, 50), (12, 2, 4, 7), (15, 1, 1, 50), (15, 2, 3, 7)]
    for way in (offers_from_table, offers_from_joins):
        assert sorted(map(tuple, way(members, pairs, 5).collect())) == expected
        assert sorted(map(tuple, way(members, pairs, 1).collect())) == [row for row in expected if row[1] == 1]
    plan = offers_from_table(members, pairs, 5)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Generate" not in plan


RETURNS = """
WITH s AS (SELECT DISTINCT p.* FROM purchase p WHERE invoice_original_amount > 0 AND transaction_datetime IS NOT NULL AND member_id IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM loyalty_member l WHERE l.member_id = p.member_id AND l.status <> 0))
SELECT member_id, count_if(transaction_datetime < '2016-10-01' AND created_datetime < '2016-10-01') AS known,
       bool_or(transaction_datetime >= '2016-10-01' AND transaction_datetime < '2016-12-30') AS returned
FROM s GROUP BY member_id HAVING known > 0
"""


def test_forecast_ranks_members_and_ignores_the_future(spark):
    path, day = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), dt.date(2016, 10, 1)
    tables = LoyaltyTables.from_folder(spark, path)
    chance = {row["member_id"]: row["return_probability"] for row in member_return_forecast(tables, day).collect()}
    members = duck(path).execute(RETURNS).fetchall()
    assert set(chance) == {member for member, _, _ in members}

    def ranked(score):
        """How often a member who returned has the higher score than one who did not."""
        back, away = [[score(m, known) for m, known, returned in members if returned == kind] for kind in (True, False)]
        return sum((b > a) + (b == a) / 2 for b in back for a in away) / (len(back) * len(away))

    assert ranked(lambda member, _: chance[member]) >= ranked(lambda _, known: known) - 0.02
    assert abs(sum(chance.values()) - sum(returned for _, _, returned in members)) < 0.1 * len(members)

    past = tables.purchase.where("transaction_datetime < '2016-10-01' and created_datetime < '2016-10-01'")
    then = member_return_forecast(LoyaltyTables.from_frames(spark, {"purchase": past, "loyalty_member": tables.loyalty_member}), day)
    assert {row["member_id"]: row["return_probability"] for row in then.collect()} == pytest.approx(chance, abs=1e-6)


def test_forecast_when_nobody_ever_returned(spark):
    sales = [(member, 1, dt.datetime(2016, 9, 1)) for member in range(5)]
    chances = [row["return_probability"] for row in member_return_forecast(tables_of(spark, sales), dt.date(2016, 10, 1)).collect()]
    assert len(chances) == 5 and len(set(chances)) == 1 and 0 <= chances[0] <= 1
