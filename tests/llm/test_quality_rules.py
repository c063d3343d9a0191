"""Document statistics against plain counting, and what the boosted trees learn."""

import re

import numpy as np
import pytest

from mallpulse.llm.boosted_trees import fit_trees
from mallpulse.llm.quality_rules import judge_quality, statistics

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_statistics(text):
    words = WORD.findall(text)
    threes = [tuple(words[n:n + 3]) for n in range(len(words) - 2)]
    repeated = {n + k for n, three in enumerate(threes) if threes.count(three) > 1 for k in range(3)}
    lines = text.split("\n")
    again = sum(bool(WORD.search(line)) and line in lines[:n] for n, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_statistics_equal_plain_counting(odd_texts):
    texts = [t[:2000] for t in odd_texts if t] + ["a b c a b c a", "a a a a", "a b c d a b c", "x\n\nx\n x\nx\n \n ", "#a *b* <c> |", "a\x1cb\x85c\xa0d e\x0bf\x0cg", "1 2 3"]
    for text in texts:
        assert statistics(text)[:5] == plain_statistics(text), text[:60]
    assert statistics("") == (0,) * 11


def test_long_text():
    text = "one two three " * 300_000
    assert statistics(text)[:5] == (900_000, 11 * 300_000, 0, 0, 900_000)


@pytest.fixture(scope="module")
def judged():
    rng = np.random.default_rng(0)
    features = rng.uniform(0, 1, (4000, 4))
    # Good with few symbols, a middling length and little repetition; some labels are wrong.
    good = (features[:, 0] < 0.6) & (np.abs(features[:, 1] - 0.5) < 0.4) & (features[:, 2] < 0.8)
    return features, np.where(rng.uniform(size=4000) < 0.03, ~good, good).astype(float), good


def test_trees_learn_and_keep_their_directions(judged):
    features, answers, good = judged
    directions = np.array([-1, 0, -1, 1])
    trees = fit_trees(features[:3000], answers[:3000], directions)
    assert ((trees.score(features[3000:]) > 0.5) == good[3000:]).mean() > 0.97
    for column in np.flatnonzero(directions):
        rows = np.repeat(features[3000:3100], 50, axis=0)
        rows[:, column] = np.tile(np.linspace(-0.5, 1.5, 50), 100)
        steps = np.diff(trees.score(rows).reshape(100, 50), axis=1)
        assert (steps * directions[column] >= -1e-12).all()


def test_scores_equal_walking_down_each_tree(judged):
    features, answers, _ = judged
    trees = fit_trees(features, answers, np.zeros(4), many=5, depth=4)
    for row in features[:50]:
        total = 0.0
        for node in trees.roots:
            while trees.child[node] != node:
                node = trees.child[node] + int(row[trees.feature[node]] > trees.limit[node])
            total += trees.value[node]
        assert trees.score(row[None])[0] == pytest.approx(1 / (1 + np.exp(-total)))


def made_up(number, poor):
    """A text made up for the test; poor ones have marks after every word."""
    return " ".join(f"w{number * 7 % 31 + k}" + "#" * poor for k in range(60))


def test_verdicts(spark):
    texts = [(n, made_up(n, n % 4 == 0), "clash") for n in range(200)]
    odd = [(1000, None, ""), (1001, "", ""), (1002, "short text", ""), (1003, "same three words " * 40, ""), (None, made_up(1, False), ""), (7, made_up(7, False), "")]
    docs = spark.createDataFrame(texts + odd, "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(n, int(n % 4 > 0)) for n in range(100)] + [(None, 1), (5, None), (5000, 0)], "doc_id long, quality int")
    rows = judge_quality(docs, labels).collect()
    assert len(rows) == 206
    kept = {row["doc_id"]: row["kept"] for row in rows}
    assert all(kept[n] == (n % 4 > 0) for n in range(200)) and kept[None]
    assert {row["doc_id"] for row in rows if row["base_failed"]} == {1000, 1001, 1002, 1003} and not any(kept[n] for n in range(1000, 1004))


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, made_up(1, True)), (2, "short")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {row["doc_id"]: (row["kept"], row["score"]) for row in judge_quality(docs, none).collect()} == {1: (True, None), 2: (False, None)}
    assert judge_quality(docs.limit(0), none).count() == 0


def test_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    rows = judge_quality(docs, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1 and quality is not null"), "doc_id").where("not base_failed").collect()
    assert sum(row["kept"] == bool(row["quality"]) for row in rows) >= 0.97 * len(rows) > 100
