"""Reversals against taking points back one by one."""

import datetime as dt
import os
import random

from mallpulse.operators.points import points_reversals
from mallpulse.sources.schemas import SCHEMAS


def one_by_one(rows):
    """What each reversal takes from the credits before it, oldest first."""
    taken, credits = [], {}
    for row in sorted((r for r in rows if r["member_id"] is not None and r["point"]),
                      key=lambda r: (r["created_datetime"], r["point"] < 0, r["sales_id"], r["issue_type"], r["point"])):
        left = credits.setdefault(row["member_id"], [])
        if row["point"] > 0:
            left.append([row["sales_id"], row["created_datetime"], row["point"]])
            continue
        owed = -row["point"]
        while owed and left:
            part = min(owed, left[0][2])
            taken.append((row["member_id"], row["sales_id"], row["created_datetime"], *left[0][:2], part))
            owed, left[0][2] = owed - part, left[0][2] - part
            if not left[0][2]:
                left.pop(0)
        if owed:
            taken.append((row["member_id"], row["sales_id"], row["created_datetime"], None, None, owed))
    return taken


def same(df, expected):
    order = lambda rows: sorted(rows, key=lambda r: tuple((v is None, v or 0) if i != 4 else str(v) for i, v in enumerate(r)))
    assert order(map(tuple, df.collect())) == order(expected)


def test_random_rows(spark):
    rng = random.Random(2)
    sizes = [1, 2, 5, 40, 3000, 10**12]
    rows = [{"sales_id": rng.randrange(300), "member_id": rng.choice([None, 1, 1, 1, 1, 2, 3]), "point": rng.choice([1, 1, -1, -2, 0]) * rng.choice(sizes),
             "created_datetime": dt.datetime(2015, 1, 1) + dt.timedelta(hours=rng.randrange(400)), "issue_type": rng.choice(["purchase", "bonus", "reversal"])} for _ in range(900)]
    rows += rows[:30]
    df = spark.createDataFrame(rows, SCHEMAS["point_issue"]).repartition(4)
    expected = one_by_one(rows)
    assert any(row[3] is None for row in expected) and any(row[3] is not None for row in expected)
    same(points_reversals(df), expected)


def test_given_rows_and_none(spark, odd):
    df = spark.read.parquet(os.path.join(odd, "point_issue.parquet"))
    same(points_reversals(df), one_by_one([row.asDict() for row in df.collect()]))
    assert points_reversals(df.limit(0)).count() == 0
