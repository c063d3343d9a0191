"""Benchmark passages in training texts, found with a positional inverted index.

The index is spread over the documents: each block of documents lists, for every indexed word,
the places where the block has it. A test window is looked up from its rarest word on: that
word's places, each moved back by the word's offset in the window, are the candidate starts, and
every further word keeps those starts that its own list confirms. Most windows end at the first
word. With ``slop`` above 0, words may stand that many places off, which finds passages with
small insertions and deletions.

Only words of the benchmark are indexed, since no others can match. The benchmark is handled in
slices of bounded size, so a large one costs more passes over the texts, not more memory.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.storage import read_table, stored
from mallpulse.llm.word_cache import by_bytes

WINDOW = 10

#: Benchmark text sent to every task at once, in bytes.
SLICE_BYTES = 8_000_000

BLOCK_CHARS = 4_000_000

#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

INDEX_SCHEMA = "block string, doc_ids array<bigint>, n_words array<bigint>, words array<binary>, counts array<bigint>, places binary"


def words_of(text: str) -> list[bytes]:
    """The words of a text: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def windows_of(item: list[bytes], size: int) -> list[tuple[bytes, ...]]:
    """All runs of ``size`` words; a shorter text is one window, an empty one has none."""
    return [tuple(item[i:i + size]) for i in range(max(1, len(item) - size + 1))] if item else []


def build_index(docs: DataFrame, vocabulary: set[bytes], gap: int = WINDOW) -> DataFrame:
    """Postings of the words in ``vocabulary``, one row per block of documents.

    Places count words through the block, with ``gap`` unused places after each document so that
    no window spans two. ``docs`` needs ``doc_id`` and ``text``; a null text has no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast({word: n for n, word in enumerate(sorted(vocabulary))})

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number_of = shared.value
        names, other = list(number_of), len(number_of)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            doc_ids = [None if x is pd.NA else int(x) for x in batch["doc_id"].astype("Int64")]
            for part in by_bytes(texts, BLOCK_CHARS):
                numbers, lengths = [], []
                for text in texts[part]:
                    words = words_of(text)
                    lengths.append(len(words))
                    numbers.append(np.fromiter((number_of.get(w, other) for w in words), np.int32, len(words)))
                    numbers.append(np.full(gap, other, np.int32))
                numbers = np.concatenate(numbers)
                places = np.flatnonzero(numbers != other)
                order = np.argsort(numbers[places], kind="stable")
                found, counts = np.unique(numbers[places], return_counts=True)
                yield pd.DataFrame({"block": [hashlib.md5(repr(doc_ids[part]).encode()).hexdigest()],
                                    "doc_ids": [doc_ids[part]], "n_words": [lengths],
                                    "words": [[names[n] for n in found]], "counts": [counts],
                                    "places": [places[order].astype("<i4").tobytes()]})

    return docs.select("doc_id", "text").mapInPandas(blocks, INDEX_SCHEMA)


def near(places: np.ndarray, starts: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """For each start: whether ``places`` (ascending) has it within ``slop``, and whether exactly."""
    after = np.searchsorted(places, starts)
    exact = places[np.minimum(after, len(places) - 1)] == starts
    if not slop:
        return exact, exact
    low, high = np.searchsorted(places, starts - slop), np.searchsorted(places, starts + slop, "right")
    return high > low, exact


def search_index(index: DataFrame, benchmark: list[tuple[str, list[bytes]]], size: int = WINDOW, slop: int = 0) -> DataFrame:
    """Per indexed document: its words, those inside an exact occurrence of a window, and the items found.

    ``items`` have an exact window in the document, ``near_items`` only windows whose words stand
    up to ``slop`` places off. ``benchmark`` lists (item id, words) and must fit one slice.
    """
    items_of: dict[tuple[bytes, ...], list[str]] = defaultdict(list)
    for item, words in benchmark:
        for window in set(windows_of(words, size)):
            items_of[window].append(item)
    frequency = {bytes(word): n for word, n in index.select(F.explode(F.arrays_zip("words", "counts")).alias("w"))
                 .groupBy("w.words").agg(F.sum("w.counts")).collect()}  # at most the slice's own words
    rarest_first = [(window, sorted(range(len(window)), key=lambda k: frequency[window[k]]), items)
                    for window, items in items_of.items() if all(word in frequency for word in window)]
    shared = index.sparkSession.sparkContext.broadcast(rarest_first)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                lists = dict(zip(map(bytes, row.words), np.split(np.frombuffer(row.places, "<i4").astype(np.int64), np.cumsum(row.counts)[:-1]), strict=False))
                first = np.cumsum(np.asarray(row.n_words) + size) - row.n_words - size
                hits, found, loose = defaultdict(list), defaultdict(set), defaultdict(set)
                for window, order, items in shared.value:
                    if any(window[k] not in lists for k in order):
                        continue
                    starts = lists[window[order[0]]] - order[0]
                    exact = np.ones(len(starts), bool)
                    for k in order[1:]:
                        close, same = near(lists[window[k]] - k, starts, slop)
                        starts, exact = starts[close], (exact & same)[close]
                        if not len(starts):
                            break
                    for start, is_exact in zip(starts.tolist(), exact.tolist(), strict=True):
                        doc = int(np.searchsorted(first, start + order[0], "right")) - 1
                        (found if is_exact else loose)[doc].update(items)
                        if is_exact:
                            hits[doc].append((start, start + len(window)))
                n_hit = []
                for doc in range(len(first)):
                    covered, end = 0, 0
                    for a, b in sorted(hits.get(doc, ())):
                        covered, end = covered + max(0, b - max(a, end)), max(end, b)
                    n_hit.append(covered)
                yield pd.DataFrame({
                    "doc_id": pd.array([None if x is None or x != x else int(x) for x in row.doc_ids], "Int64"), "n_words": row.n_words,
                    "hit_ranges": [[f"{a - first[doc]}:{b - first[doc]}" for a, b in sorted(hits.get(doc, ()))] for doc in range(len(first))],
                    "n_hit": n_hit, "items": [sorted(found.get(doc, ())) for doc in range(len(first))],
                    "near_items": [sorted(loose.get(doc, set()) - found.get(doc, set())) for doc in range(len(first))]})

    return index.mapInPandas(search, "doc_id bigint, n_words bigint, hit_ranges array<string>, n_hit bigint, items array<string>, near_items array<string>")


def covered_words(ranges: pd.Series) -> pd.Series:
    """Words inside at least one ``start:end`` range."""

    def count(each) -> int:
        covered = end = 0
        for a, b in sorted(tuple(map(int, r.split(":"))) for r in each):
            covered, end = covered + max(0, b - max(a, end)), max(end, b)
        return covered

    return ranges.map(count).astype("int64")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, slop: int = 0) -> DataFrame:
    """Match every document against every benchmark item.

    Reads ``doc_id`` and ``text``, and ``item_id`` and ``text``; other columns are ignored. Items
    without words match nothing; items that share an id count as one. Every row of
    ``docs`` has its own in the result, also repeated ones and those without id or text.
    """
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices, found = n_bytes // SLICE_BYTES + 1, None
    if slices > 1:  # a stored number per row, by which the slices' findings are put together
        numbered = stored(docs.select(F.col("doc_id").cast("bigint").alias("own_id"), "text", F.monotonically_increasing_id().alias("doc_id")), "numbered")
        docs = numbered.select("doc_id", "text")
    for n in range(slices):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == n).collect()
        part = [(item, words_of(text or "")) for item, text in part]
        index = stored(build_index(docs, {w for _, words in part for w in words}, size), "postings")
        matches = search_index(index, part, size, slop)
        found = matches if found is None else found.unionByName(matches)
    if slices == 1:
        return found.drop("hit_ranges")
    merged = found.groupBy("doc_id").agg(
        F.any_value("n_words").alias("n_words"),
        F.flatten(F.collect_list("hit_ranges")).alias("hit_ranges"),
        *(F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("items", "near_items")))
    merged = merged.withColumn("n_hit", F.pandas_udf(covered_words, "bigint")("hit_ranges"))
    return merged.join(numbered.select("doc_id", "own_id"), "doc_id").select(
        F.col("own_id").alias("doc_id"), "n_words", "n_hit", "items", F.array_except("near_items", "items").alias("near_items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that hold an exact window of a benchmark item; columns stay as they are.

    Rows that share an id go together; rows without an id are kept.
    """
    found = benchmark_matches(docs, benchmark).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents, with a digest of the items each document has."""
    found = benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), slop=2)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("bigint").alias("n_near_items"))
