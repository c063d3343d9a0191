"""Quality of documents: fixed limits on length and repetition, then a learned judgement.

One pass over the texts takes their statistics. Boosted trees, fitted to documents that people have
judged, tell good from poor ones by these numbers alone. More symbols, repetition or capitals can
never raise a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.boosted_trees import Trees, fit_trees
from mallpulse.llm.storage import read_table, stored

WHITE_SPACE, SYMBOLS, MARKS = b" \t\n\r\v\f", b"#*$%&|<>", b".,;:!?"
LEAST_WORDS, MOST_REPEATED = 50, 0.5

#: Judged documents to learn from, at most; drawn by a hash of their ids.
SAMPLE = 20_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_capitals", "n_letters", "n_digits", "n_marks"]

#: What the trees see, and how the score may change with it.
FEATURES = {"words": 0, "word length": 0, "symbols per word": -1, "repeated lines": -1, "repeated words": -1, "capitals per letter": -1,
            "words per line": 0, "distinct words": 0, "digits per character": 0, "marks per word": 0}


def repeated_words(words: list[bytes]) -> int:
    """Words inside a row of three words that the text has at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    pairs = np.unique(codes[:-1] * len(numbers) + codes[1:], return_inverse=True)[1]
    _, triples, times = np.unique(pairs[:-1] * len(numbers) + codes[2:], return_inverse=True, return_counts=True)
    again = np.pad(times[triples] > 1, 2)
    return int((again[2:] | again[1:-1] | again[:-2]).sum())


def statistics(text: str) -> tuple[int, ...]:
    """The numbers named in ``COUNTS``; letters, digits and capitals are those of ASCII."""
    data = text.encode()
    raw, words = np.frombuffer(data, np.uint8), data.split()  # splits at WHITE_SPACE alone
    has = sum(np.bincount(raw[at:at + 2**20], minlength=256) for at in range(0, len(raw) + 1, 2**20))
    of = lambda some: int(has[list(some)].sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    capitals = int(has[65:91].sum())
    return (len(words), len(text) - of(WHITE_SPACE), of(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words), len(lines),
            len(set(words)), capitals, capitals + int(has[97:123].sum()), int(has[48:58].sum()), of(MARKS))


def features_of(counts: pd.DataFrame) -> np.ndarray:
    """The ``FEATURES`` of each row of ``COUNTS``."""
    c = {name: counts[name].to_numpy(float) for name in COUNTS}
    share = lambda part, whole: c[part] / np.maximum(c[whole], 1)
    return np.stack([c["n_words"], share("word_chars", "n_words"), share("n_symbols", "n_words"), share("n_dup_lines", "n_lines"),
                     share("n_repeat_words", "n_words"), share("n_capitals", "n_letters"), share("n_words", "n_lines"),
                     share("n_distinct", "n_words"), share("n_digits", "word_chars"), share("n_marks", "n_words")], 1)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every document's whole text; a null text has none of anything."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([statistics(text) for text in batch["text"].fillna("")], columns=COUNTS, dtype="int64")
            yield rows.assign(doc_id=batch["doc_id"].to_numpy())

    schema = ", ".join(f"{name} bigint" for name in COUNTS) + ", doc_id " + docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(counted, schema)


def learn_quality(counts: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees | None:
    """Trees that tell documents of ``quality`` 1 from those of 0; None unless there are some of both.

    A document with several labels has the lowest; of several rows with one id, one is used.
    """
    judged = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    drawn = judged.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = (counts.join(F.broadcast(drawn), "doc_id").groupBy("doc_id", "quality").agg(F.min(F.struct(*COUNTS)).alias("counts"))
            .select("doc_id", "quality", "counts.*").toPandas())  # at most the sample
    if rows["quality"].nunique() < 2:
        return None
    rows = rows.sort_values("doc_id", kind="stable")
    return fit_trees(features_of(rows), rows["quality"].to_numpy(float), np.array(list(FEATURES.values())))


def judge_quality(docs: DataFrame, labels: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Per document: its statistics, whether it fails the fixed limits, its score and whether to keep it.

    A document fails with fewer than ``LEAST_WORDS`` words or more than ``MOST_REPEATED`` of them in repeated
    rows of three. Others are kept from ``least_score`` on, or always if nothing could be learned (null score).
    Null texts count as empty and fail; repeated rows and null ids are kept; other columns are ignored.
    """
    counts = stored(text_statistics(docs), "text_statistics")
    trees = learn_quality(counts, labels)

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(trees.score(features_of(pd.concat(columns, axis=1, keys=COUNTS))))

    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (counts.withColumn("base_failed", failed).withColumn("score", score(*COUNTS) if trees else F.lit(None).cast("double"))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("score") >= least_score, F.lit(True))))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of all documents, learned from the table of labels."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "score")
