"""Near-duplicate texts: a similarity join on word shingles along chosen paths.

A text is the set of its five-word shingles; two texts are linked if their sets have a Jaccard
similarity of at least 0.8. Every run of the join splits the sets into buckets by a shingle that
each set samples from itself, which similar sets mostly sample alike, and splits a bucket again by
another sampled shingle while it is large. The sets of a small bucket are all compared with each
other, exactly. One run finds a linked pair with the probability that its sets chose the same
path; runs are repeated until the target recall, also for pairs on the longest paths.

Equal sets are joined once and weighted. A pair that met in an earlier run is not counted again:
every set carries its buckets of all runs. Buckets return sums and spanning links, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.benchmark_index import words_of
from mallpulse.llm.components import connected_components
from mallpulse.llm.storage import read_table, stored
from mallpulse.llm.word_cache import WordCache

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99

#: Sampled shingles on a path: at first, and at most. Buckets of up to SMALL sets are not split again.
FIRST_STEPS, MOST_STEPS, SMALL = 2, 4, 64

#: A bucket that stays large at the end of its path is compared in blocks of so many sets.
BLOCK = 256


def runs_for(threshold: float) -> int:
    """Runs after which a pair at the threshold has met with the target recall, even if all its buckets were large."""
    missed = 1 - threshold ** MOST_STEPS
    return math.ceil(math.log(1 - RECALL) / math.log(missed)) if missed > 0 else 1


def mixers(runs: int) -> np.ndarray:
    """Odd multipliers that order the shingles differently for every run and step."""
    return np.random.default_rng(8).integers(0, 2**63, runs * MOST_STEPS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def word_hashes() -> WordCache:
    return WordCache(lambda words: map(xxhash.xxh3_64_intdigest, words))


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct shingles of a text as 64-bit hashes; one for a text of fewer than five words."""
    words = words_of(text or "")
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(word_hashes().look_up([words]), words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k:len(words) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def chosen_shingles(found: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """For every run and step, the shingle that the set samples: the least one in that step's order."""
    return np.array([(found * mixer).min() for mixer in orders]).view(np.int64)


def set_id(found: np.ndarray) -> str | None:
    return blake2b(found.tobytes(), digest_size=12).hexdigest() if len(found) else None


def groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The groups of rows with one ``key``, from batches sorted by it."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if rest and rest[-1][key].iat[-1] != keys[start]:
                yield pd.concat(rest)
                rest = []
            rest.append(batch[start:end])
    if rest:
        yield pd.concat(rest)


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets have at least the given Jaccard similarity, compared exactly."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = counts[inverse] > 1
    number = np.cumsum(counts > 1)[inverse[shared]] - 1
    owner, common, width = owner[shared], np.zeros((n, n), np.float32), 1 << 12
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[order]
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        a, b = np.searchsorted(number, [start, start + width])
        has = np.zeros((n, width), np.float32)
        has[owner[a:b], number[a:b] - start] = 1
        common += has @ has.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3


def compare_bucket(bucket: pd.DataFrame, run: int, threshold: float) -> pd.DataFrame:
    """Links of each set of a bucket that no earlier run has counted, and a set that spans its part."""
    linked = similar([np.frombuffer(s, "<u8") for s in bucket["shingles"]], threshold)
    np.fill_diagonal(linked, False)
    blocks, paths = bucket["own_block"].to_numpy(), np.array(bucket["paths"].tolist(), np.int64).reshape(len(bucket), -1)
    if (blocks != blocks[0]).any():
        linked &= blocks[:, None] != blocks[None, :]
    for earlier in range(run):
        linked &= (paths[:, earlier, None] != paths[None, :, earlier]) | (paths[:, earlier, None] == 0)
    part = np.arange(len(bucket))
    while (lower := np.minimum(part, np.where(linked, part[None, :], len(part)).min(1)))[:].tolist() != part.tolist():
        part = lower
    ids = bucket["set_id"].to_numpy()
    return pd.DataFrame({"set_id": ids, "links": linked @ bucket["copies"].to_numpy(), "spans": ids[part]})[linked.any(1)]


def sampled_paths(sets: DataFrame, runs: int) -> DataFrame:
    """``(set_id, run, path, size)``: the bucket of at least two sets that each set ends up in, per run."""
    step = lambda n: F.element_at("steps", n)
    live = sets.select("set_id", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.slice("chosen", r * MOST_STEPS + 1, MOST_STEPS))).alias("run", "steps"))
    live = live.withColumn("path", F.xxhash64("run", *(step(n + 1) for n in range(FIRST_STEPS))))
    ended = None
    for depth in range(FIRST_STEPS, MOST_STEPS + 1):
        sizes = live.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        live = stored(live.join(sizes, "path"), "paths")
        done = (live if depth == MOST_STEPS else live.where(F.col("size") <= SMALL)).select("set_id", "run", "path", "size")
        ended = done if ended is None else ended.unionByName(done)
        if depth < MOST_STEPS:
            live = live.where(F.col("size") > SMALL).withColumn("path", F.xxhash64("path", step(depth + 1))).drop("size")
    return ended


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id, n_links)`` for every row of ``docs``.

    ``class_id`` is the smallest ``doc_id`` among the texts connected by links, nulls aside, and ``n_links`` the
    number of other rows linked to this one, exact copies included. Reads ``doc_id`` and ``text``;
    other columns are ignored. A text without words is linked to nothing and its class is its own
    id. Texts of fewer than five words are alike only if their words are the same. A lower
    threshold takes more runs: 9 at 0.8, 72 at 0.5.
    """
    runs = runs_for(threshold)
    orders = mixers(runs)

    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(set_id(found), chosen_shingles(found, orders) if len(found) else None) for found in map(shingles, batch["text"])]
            yield batch[["doc_id", "digest"]].assign(set_id=[r[0] for r in rows], chosen=[r[1] for r in rows])

    def with_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(shingles=[shingles(t).astype("<u8").tobytes() for t in batch["text"]])

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bucket in groups(batches, "bucket"):
            yield compare_bucket(bucket, int(bucket["run"].iat[0]), threshold)

    texts = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("digest"))
    members = stored(texts.mapInPandas(sampled, "doc_id bigint, digest bigint, set_id string, chosen array<bigint>"), "shingled")
    sets = members.where("set_id is not null").groupBy("set_id").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "digest")).alias("first"), F.any_value("chosen").alias("chosen"))
    sets = stored(sets, "sets")

    # One text of every set that shares a bucket, with its buckets of all runs (0: none).
    places = sampled_paths(sets, runs).groupBy("set_id").agg(F.map_from_entries(F.collect_list(F.struct("run", F.struct("path", "size")))).alias("places"))
    wanted = places.join(sets, "set_id").select("set_id", "copies", "places", F.col("first.doc_id").alias("first_id"), F.col("first.digest").alias("digest"))
    chosen = (texts.join(wanted, (texts["digest"] == wanted["digest"]) & texts["doc_id"].eqNullSafe(wanted["first_id"]))
              .select("set_id", "copies", "places", "text").dropDuplicates(["set_id"]))
    chosen = chosen.mapInPandas(with_shingles, "set_id string, copies bigint, places map<int,struct<path:bigint,size:bigint>>, shingles binary")

    # Large buckets are dealt out as pairs of blocks.
    at = chosen.select("set_id", "copies", "shingles", F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.try_element_at("places", r)["path"], F.lit(0))).alias("paths"),
                       F.explode("places").alias("run", "place"))
    n_blocks = F.ceil(F.col("place.size") / BLOCK).cast("int")
    at = (at.withColumn("own_block", F.when(n_blocks > 1, F.pmod(F.xxhash64("set_id"), n_blocks)).otherwise(0).cast("int"))
          .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
          .withColumn("bucket", F.xxhash64("run", "place.path", F.least("own_block", "other"), F.greatest("own_block", "other"))))
    found = stored(at.select("bucket", "run", "set_id", "copies", "shingles", "paths", "own_block").repartition("bucket").sortWithinPartitions("bucket")
                   .mapInPandas(compared, "set_id string, links bigint, spans string"), "links")

    links = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("set_id", "spans"))
    rooted = (sets.select("set_id", "copies", "least_id").join(links, "set_id", "left")
              .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id")))
    classes = rooted.groupBy("root").agg(F.min("least_id").alias("class_id"))
    judged = rooted.join(classes, "root").select("set_id", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return members.join(judged, "set_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """Keep one document of every class of near duplicates, the one with the smallest id.

    Rows without an id are kept; rows that repeat the kept id stay together.
    """
    classes = near_duplicates(docs)
    others = classes.where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
