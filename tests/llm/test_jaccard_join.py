import random
import re

import pytest

from mallpulse.llm.jaccard_join import keep_one_per_class, near_duplicates


def shingle_set(text):
    words = re.findall("[a-z0-9]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Class and link count of every row by comparing all pairs."""
    sets = [shingle_set(text) for _, text in rows]
    linked = [[j for j in range(len(rows)) if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(rows))]
    part = list(range(len(rows)))
    for _ in rows:
        part = [min([part[i], *(part[j] for j in linked[i])]) for i in range(len(rows))]
    return {rows[i][0]: (min(rows[j][0] for j in range(len(rows)) if part[j] == part[i]), len(linked[i])) for i in range(len(rows))}


def test_join_equals_all_pairs(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = []
    for group in range(60):
        base = [word() for _ in range(rng.choice([3, 5, 40, 200]))]
        for _ in range(rng.choice([1, 1, 2, 5])):
            copy = base[:]
            for _ in range(rng.choice([0, 0, 1, 2])):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy)))
    base = [word() for _ in range(300)]
    rows += [(len(rows) + n, " ".join([*base[:n % 280], word(), *base[n % 280:]])) for n in range(330)]  # one bucket of many blocks
    rows += [(5000, None), (5001, ""), (5002, "?!"), (5003, "Only Four words, here"), (5004, "only four words here!")]
    expected = brute_force(rows)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, text string, class_id int").repartition(4)
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates(docs).collect()}
    assert got.keys() == expected.keys()
    assert sum(got[n][0] != expected[n][0] for n in got) <= 0.01 * len(got)
    assert all(got[n][1] <= expected[n][1] for n in got)
    assert sum(n for _, n in got.values()) >= 0.99 * sum(n for _, n in expected.values())


@pytest.mark.parametrize(("threshold", "own_words"), [(0.8, 10), (0.5, 40)])
def test_recall_in_large_buckets(spark, threshold, own_words):
    """Every group shares a passage of 80 shingles, and all its pairs lie exactly at the threshold."""
    rng = random.Random(7)
    prose = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    rows, groups, size = [], 24, 120
    for _ in range(groups):
        passage = prose(84)
        rows += [(len(rows) + n, " ".join(passage + prose(own_words))) for n in range(size)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(4)
    found = sum(r["n_links"] for r in near_duplicates(docs, threshold).collect())
    assert 0.985 * groups * size * (size - 1) <= found <= groups * size * (size - 1)


def test_repeated_and_missing_ids_and_no_rows(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (2, text, "x"), (None, text, "x"), (None, None, "x"), (3, None, "x")], "doc_id int, text string, lang string")
    assert sorted((r["doc_id"], r["n_links"]) for r in near_duplicates(docs).collect() if r["doc_id"]) == [(1, 3), (1, 3), (2, 3), (3, 0)]
    kept = keep_one_per_class(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 3, None}
    assert near_duplicates(docs.where("false")).count() == 0
