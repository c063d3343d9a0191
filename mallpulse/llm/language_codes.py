"""Language identification with error-correcting output codes.

Every language has a codeword of bits that differ in many places from the others'. One binary
classifier per bit looks at a text's byte trigrams and tells the languages whose bit is set from
the rest. Decoding adds up, for each language, how badly the classifiers disagree with its
codeword, each weighted by how well it separates its two sides; the nearest codeword wins. A few
wrong bits therefore do no harm, and a close runner-up marks an ambiguous text. A text that even the
nearest codeword hardly agrees with is in none of the languages, or no language at all.

The classifiers are naive Bayes models. Spark adds up the trigrams of all training texts per
language, so nothing is sampled and only one row of counts per language reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.storage import read_table

FEATURES = 1 << 14
UNKNOWN = "und"

#: Trigrams beyond this number add no further certainty, since neighbouring ones depend on each other.
EVIDENCE = 40

#: A text is ambiguous if its language scores less than this.
CLEAR = 0.6

#: A text is in a known language if it agrees with its codeword at least so much, where 1 is usual for the language.
KNOWN = 0.3

LETTER_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed byte trigram stands in the text's words, read with the spaces between them."""
    data = b" ".join([b"", *text.encode("utf-8", "surrogatepass").translate(LETTER_BYTES).split(), b""])
    a = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(a) < 3:
        return np.zeros(FEATURES, np.int64)
    mixed = ((a[:-2] << np.uint32(16)) | (a[1:-1] << np.uint32(8)) | a[2:]) * np.uint32(0x9E3779B1)
    return np.bincount(mixed >> np.uint32(18), minlength=FEATURES)


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of +1 and -1: every way to split few languages, random splits of many."""
    if n <= 6:
        splits = np.arange(1, max(2, 2 ** (n - 1)))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1, -1)
    rng, bits = np.random.default_rng(n), int(np.ceil(12 * np.log2(n)))
    drawn = [np.where(rng.random((n, bits)) < 0.5, 1, -1) for _ in range(50)]
    return max(drawn, key=lambda code: -np.max(code @ code.T - 2 * bits * np.eye(n)))


class LanguageModel:
    """Trigram weights of the bit classifiers, with the codewords they predict."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.code = languages, codewords(len(languages))
        share = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
        sides = [np.stack([share[self.code[:, bit] == side].mean(0) if (self.code[:, bit] == side).any() else np.full(FEATURES, 1 / FEATURES) for side in (1, -1)])
                 for bit in range(self.code.shape[1])]
        self.weights = np.stack([np.log(one / other) for one, other in sides], 1).astype(np.float32)
        reliability = np.array([((one - other) * np.log(one / other)).sum() for one, other in sides])
        self.reliability = reliability / max(reliability.sum(), 1e-9)
        self.usual = (self.code * (share @ self.weights)) @ self.reliability

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and how clear the choice is, from 0 to 1."""
        return self.decode(text)[:2]

    def decode(self, text: str | None) -> tuple[str, float, bool]:
        """The language of a text, how clear the choice is, and whether the text is in a known language.

        If no language was learned, any text with a letter may be in one and counts as known.
        """
        if not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        if not self.languages:
            return UNKNOWN, 0.0, True
        counts = trigram_counts(text)
        n = max(1, counts.sum())
        each = counts @ self.weights / n
        bits = each * min(n, EVIDENCE)
        loss = np.logaddexp(0, -self.code * bits) @ self.reliability * self.code.shape[1]
        chance = np.exp(loss.min() - loss)
        best = int(loss.argmin())
        known = self.languages[best] != UNKNOWN and self.code[best] * each @ self.reliability >= KNOWN * self.usual[best]
        return self.languages[best], float(chance[best] / chance.sum()), bool(known)


def train(docs: DataFrame) -> LanguageModel:
    """Learn from all rows of ``docs`` that have a ``text`` and a ``lang``."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                totals.setdefault(lang, np.zeros(FEATURES, np.int64))
                totals[lang] += trigram_counts(text)
        for lang, total in totals.items():
            some = np.union1d(np.flatnonzero(total), [0])  # a language without any trigram counts too
            yield pd.DataFrame({"lang": lang, "trigram": some, "n": total[some]})

    found = (docs.select("lang", "text").where("lang is not null and text is not null").mapInPandas(counted, "lang string, trigram int, n bigint")
             .groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toPandas())  # at most FEATURES rows per language
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), FEATURES), np.int64)
    counts[np.searchsorted(languages, found["lang"]) if languages else [], found["trigram"].astype(int)] = found["n"]
    return LanguageModel(languages, counts)


def language(text: str | Column, model: LanguageModel) -> Column:
    """``(lang, score, known, ambiguous)`` of a text column.

    A text that is null or has no letter is ``und`` with score 0, and neither known nor ambiguous.
    """

    @F.pandas_udf("lang string, score double, known boolean, ambiguous boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([model.decode(t) for t in batch], columns=["lang", "score", "known"]).astype({"lang": object, "score": float, "known": bool})
            yield found.assign(ambiguous=(found["score"] < CLEAR) & (found["lang"] != UNKNOWN))

    return predicted(text)


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept from training, to measure the model: a quarter of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Drop the documents whose text is in none of the languages that ``docs`` names; all columns stay as they are.

    All documents are learned from, so that a rare language isn't missed. If none names its
    language, all texts with letters stay.
    """
    return docs.where(language("text", train(docs))["known"])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out("doc_id")))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), language("text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"))
