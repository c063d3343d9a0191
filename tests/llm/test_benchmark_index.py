import random
import re

import pytest

from mallpulse.llm import benchmark_index
from mallpulse.llm.benchmark_index import benchmark_matches

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_brute_force(text, items):
    found, hit, own = set(), set(), words(text)
    for item, passage in items:
        passage = words(passage)
        size = min(10, len(passage))
        for i in range(len(passage) - size + 1 if passage else 0):
            for at in range(len(own) - size + 1):
                if own[at:at + size] == passage[i:i + size]:
                    found.add(str(item))
                    hit.update(range(at, at + size))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("slice_bytes", [8_000_000, 300])
def test_matches_equal_brute_force(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(benchmark_index, "SLICE_BYTES", slice_bytes)
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice(["a", "Bé", "c,", "d\n", "é", "F1"]) for _ in range(n))
    items = [(i, prose(rng.choice([2, 9, 10, 14, 25]))) for i in range(12)] + [(100, None), (101, ""), (102, "?!"), (None, "a a"), (103, "a c d")]
    docs = [(i, prose(rng.choice([0, 1, 5, 60])) + (" " + rng.choice(items[:12])[1] + " x y" if i % 3 else ""), "x") for i in range(40)]
    docs += [(40, None, "x"), (41, "", "x"), (42, "... ---", "x"), (43, items[4][1] * 30, "x")]
    got = {r["doc_id"]: r for r in benchmark_matches(
        spark.createDataFrame(docs, "doc_id bigint, text string, item_id string").repartition(3),
        spark.createDataFrame(items, "item_id int, text string")).collect()}
    assert len(got) == len(docs)
    for doc, text, _ in docs:
        row = got[doc]
        assert (row["n_words"], row["n_hit"], list(row["items"])) == by_brute_force(text, [x for x in items if x[0] is not None]), text


def test_near_matches_allow_small_shifts(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = [(1, "so one two three four NEW five six seven eight nine ten"), (2, passage), (3, "ten nine one"), (4, "unrelated")]
    frame, items = spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame([(7, passage)], "item_id int, text string")
    got = {r["doc_id"]: (list(r["items"]), list(r["near_items"])) for r in benchmark_matches(frame, items, slop=1).collect()}
    assert got == {1: ([], ["7"]), 2: (["7"], []), 3: ([], []), 4: ([], [])}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id int, text string"), spark.createDataFrame([], "item_id int, text string")
    assert benchmark_matches(docs, items).count() == 0
    assert benchmark_matches(spark.createDataFrame([(1, "a b")], docs.schema), items).first()["n_words"] == 2


def test_every_row_stays_however_large_the_benchmark(spark, monkeypatch):
    items = [(n, " ".join(f"word{n}x{k}" for k in range(10))) for n in range(8)]
    docs = [(1, items[0][1]), (1, items[0][1]), (None, items[1][1]), (None, items[2][1]), (None, None), (2, "other words")]
    frames = spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    expected = sorted([("1", 10, ["0"]), ("1", 10, ["0"]), ("None", 10, ["1"]), ("None", 10, ["2"]), ("None", 0, []), ("2", 0, [])])
    for slice_bytes in (8_000_000, 300):
        monkeypatch.setattr(benchmark_index, "SLICE_BYTES", slice_bytes)
        assert sorted((str(r["doc_id"]), r["n_hit"], list(r["items"])) for r in benchmark_matches(*frames).collect()) == expected
