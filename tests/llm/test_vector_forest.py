import numpy as np
import pytest

from mallpulse.llm.vector_forest import LEAF_SHARE, LEAF_VECTORS, LEAVES_PER_QUERY, SAMPLE, TREES, Forest, nearest_neighbours


def brute_force(rows, query, k):
    vector = np.array(dict(rows)[query], np.float64)
    return sorted((float(np.sqrt(((np.array(v, np.float64) - vector) ** 2).sum())), n) for n, v in rows if n != query)[:k]


@pytest.mark.parametrize("n", [5, 300, 6000])
def test_recall_and_exact_scores(spark, n):
    rng = np.random.default_rng(n)
    centres = rng.standard_normal((20, 32))
    rows = [(i, (centres[i % 20] + 0.7 * rng.standard_normal(32)).astype(np.float32).tolist()) for i in range(n)]
    rows += [(n + i, rows[0][1]) for i in range(30)]  # copies
    odd = [(90_001, None), (90_002, [0.0] * 32), (90_003, [float("nan")] * 32), (90_004, [None] * 32), (90_005, [1.0]), (90_006, [float("inf")] * 32), (None, rows[1][1])]
    vectors = spark.createDataFrame([(*r, 0.5) for r in rows + odd], "vec_id bigint, embedding array<float>, score double").repartition(4)
    got = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0 or vec_id > 90000")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
        assert len(got[r["query_id"]]) == r["rank"]
    expected = {q: brute_force(rows, q, 10) for q, _ in rows if q % 100 == 0}
    assert got.keys() == expected.keys() and all(len(got[q]) == len(expected[q]) for q in got)
    hits = np.mean([len({i for _, i in got[q]} & {i for _, i in expected[q]}) / len(expected[q]) for q in got])
    assert hits >= (0.9 if n > 1000 else 1)
    for q in got if n <= 1000 else [0]:
        assert [i for _, i in got[q]] == [i for _, i in expected[q]]
        assert [s for s, _ in got[q]] == pytest.approx([s for s, _ in expected[q]])


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert nearest_neighbours(empty, empty).count() == 0


def test_recall_holds_with_many_leaves(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((12_000, 32)).astype(np.float32))]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(4)
    got = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 200 = 0"), leaf_vectors=8).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    table = np.array([v for _, v in rows])
    nearest = {q: set(np.argsort(((table - table[q]) ** 2).sum(1))[1:11].tolist()) for q in range(0, 12_000, 200)}
    assert np.mean([len(got[q] & nearest[q]) / 10 for q in nearest]) >= 0.9


@pytest.mark.parametrize("n", [51_000, 260_000])
def test_recall_without_structure(n):
    rng = np.random.default_rng(n)
    table = rng.standard_normal((n, 64)).astype(np.float32)
    forest = Forest(table[:SAMPLE], int(np.ceil(np.log2(min(n, SAMPLE) / LEAF_VECTORS))), TREES)
    leaves, hits = forest.leaves(table), []
    for query in table[:60]:
        nearest = np.argsort(((table - query) ** 2).sum(1))[1:11]
        hits.append(np.isin(leaves[nearest], forest.search(query, forest.leaves_to_read(LEAF_SHARE, LEAVES_PER_QUERY))).any(1).mean())
    assert np.mean(hits) >= 0.9
