"""Nearest neighbours with a forest of random-projection trees.

Every tree halves the vectors again and again by random directions at the median, until a leaf holds
a few hundred. Directions and medians are fitted on a bounded sample; all vectors are then sorted into
the leaves of all trees. A query walks the whole forest with one priority queue that always takes up
the branch, of whichever tree, that it missed by the least, until enough leaves are collected: a fixed
share of the forest, since a fixed number would be an ever smaller part of a growing table. The leaves'
vectors are compared with it exactly.

Equal vectors are indexed once. Since ties go to the smaller id, only the smallest ids of equal
vectors can be among a query's neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallpulse.llm.jaccard_join import groups
from mallpulse.llm.storage import read_table, stored

#: Vectors that the directions and medians are fitted on, at most (64 MB of 64 components).
SAMPLE = 250_000

TREES, LEAF_VECTORS = 16, 256

#: A query reads this share of all leaves, and at least so many. Both are the same for 256 leaves a tree.
LEAF_SHARE, LEAVES_PER_QUERY = 180 / 4096, 180


class Forest:
    """Trees as arrays: node ``n`` of a tree has the children ``2n + 1`` and ``2n + 2``."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.depth, inner = depth, 2**depth - 1
        self.directions = rng.standard_normal((trees, depth, sample.shape[1])).astype(np.float32)
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.cuts = np.zeros((trees, inner), np.float32)
        for tree in range(trees):
            parts = [np.arange(len(sample))]
            shifts = sample @ self.directions[tree].T
            for node in range(inner):
                part, level = parts[node], int(np.log2(node + 1))
                along = shifts[part, level]
                self.cuts[tree, node] = np.median(along) if len(part) else 0
                above = along > self.cuts[tree, node]
                parts += [part[~above], part[above]]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree, numbered through the forest."""
        found = np.zeros((len(vectors), len(self.cuts)), np.int64)
        for tree, cuts in enumerate(self.cuts):
            along = vectors @ self.directions[tree].T
            node = np.zeros(len(vectors), np.int64)
            for level in range(self.depth):
                node = 2 * node + 1 + (along[:, level] > cuts[node])
            found[:, tree] = (tree << self.depth) + node - (2**self.depth - 1)
        return found

    def leaves_to_read(self, share: float, least: int) -> int:
        """How many leaves a query needs for its share of the forest."""
        return max(least, int(np.ceil(share * (len(self.cuts) << self.depth))))

    def search(self, vector: np.ndarray, n_leaves: int) -> list[int]:
        """The leaves nearest to a vector over all trees, by the widest gap on the way to them."""
        along, inner = self.directions @ vector, 2**self.depth - 1
        queue, found = [(0.0, tree, 0, 0) for tree in range(len(self.cuts))], []
        while queue and len(found) < n_leaves:
            missed, tree, node, level = heapq.heappop(queue)
            while node < inner:
                gap = float(along[tree, level] - self.cuts[tree, node])
                nearer = 2 * node + 1 + (gap > 0)
                heapq.heappush(queue, (max(missed, abs(gap)), tree, 4 * node + 3 - nearer, level + 1))
                node, level = nearer, level + 1
            found.append((tree << self.depth) + node - inner)
        return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, trees: int = TREES, leaf_vectors: int = LEAF_VECTORS,
                       leaves_per_query: int = LEAVES_PER_QUERY, sample: int = SAMPLE, leaf_share: float = LEAF_SHARE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: up to ``k`` nearest vectors of every query, nearest first.

    Both tables need ``vec_id`` and ``embedding``; a query's own id is never among its neighbours.
    The score is the Euclidean distance in double precision. Vectors that are null or zero, hold
    null or non-finite components, or differ in length from most others take no part.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = lambda df: df.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
    keyed = lambda df: df.withColumn("vector", F.md5(F.array_join("embedding", ",")))
    vectors, queries = stored(keyed(usable(vectors)), "vectors"), keyed(usable(queries))
    sizes = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], result)
    vectors, queries = (df.where(F.size("embedding") == sizes["n"]) for df in (vectors, queries))

    smallest_ids = (vectors.select("vector", "vec_id").distinct().withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id")))
                    .where(F.col("place") <= k + 1).groupBy("vector").agg(F.collect_list("vec_id").alias("ids")))  # k + 1 at most
    distinct = stored(vectors.groupBy("vector").agg(F.any_value("embedding").alias("embedding")).join(smallest_ids, "vector"), "distinct_vectors")
    wanted = queries.groupBy("vector").agg(F.any_value("embedding").alias("embedding"))

    n = distinct.count()
    share = min(1.0, sample / max(n, 1))
    drawn = distinct.where(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < int(share * 1_000_000)).select("embedding").toPandas()["embedding"]
    depth = max(0, int(np.ceil(np.log2(max(1, min(n, sample)) / leaf_vectors))))
    depth = 0 if n <= leaf_vectors * 8 else depth
    forest = Forest(np.array(drawn.tolist(), np.float32).reshape(-1, sizes["n"]), depth, trees if depth else 1)
    n_leaves = forest.leaves_to_read(leaf_share, leaves_per_query)
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            leaves = shared.value.leaves(np.array(batch["embedding"].tolist(), np.float32))
            yield pd.DataFrame({"leaf": list(leaves), "query": None, "ids": batch["ids"], "embedding": batch["embedding"]})

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            leaves = [shared.value.search(np.asarray(v, np.float32), n_leaves) for v in batch["embedding"]]
            yield pd.DataFrame({"leaf": leaves, "query": batch["vector"], "ids": None, "embedding": batch["embedding"]})

    def reranked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[str, int, float]] = []
        for leaf in groups(batches, "leaf"):
            asks = leaf["query"].notna().to_numpy()
            if not asks.any() or asks.all():
                continue
            points, ids = np.array(leaf["embedding"][~asks].tolist(), np.float64), leaf["ids"][~asks].to_numpy()
            for query, vector in zip(leaf["query"][asks], leaf["embedding"][asks], strict=True):
                distance = np.sqrt(((points - vector) ** 2).sum(1))
                near = np.flatnonzero(distance <= np.partition(distance, k)[k]) if len(points) > k + 1 else np.arange(len(points))
                found += [(query, id_, score) for score, id_ in sorted((distance[i], int(id_)) for i in near for id_ in ids[i])[:k + 1]]
            if len(found) > 20_000:
                yield pd.DataFrame(found, columns=["vector", "vec_id", "score"])
                found = []
        if found:
            yield pd.DataFrame(found, columns=["vector", "vec_id", "score"])

    entries = "leaf array<bigint>, query string, ids array<bigint>, embedding array<double>"
    rows = distinct.mapInPandas(indexed, entries).union(wanted.mapInPandas(searched, entries)).withColumn("leaf", F.explode("leaf"))
    found = (rows.repartition("leaf").sortWithinPartitions("leaf").mapInPandas(reranked, "vector string, vec_id bigint, score double")
             .groupBy("vector", "vec_id").agg(F.min("score").alias("score")))
    order = Window.partitionBy("vector").orderBy("score", "vec_id")
    found = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    return (queries.select("vector", F.col("vec_id").alias("query_id")).distinct().join(found, "vector").where("query_id != vec_id")
            .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
