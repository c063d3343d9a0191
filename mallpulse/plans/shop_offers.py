"""Shops that a member has not bought in yet and that suit them best."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, ReportSettings
from ..operators.dimensions import shop_directory
from ..sources import LoyaltyTables
from .customers import shop_buyers, shop_shared_buyers

#: Two shops with the same buyers are this much alike.
FULL_LIKENESS = 1_000_000


def shop_likeness(tables: LoyaltyTables, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``shop_id, other_id, likeness`` in both directions: the share of two shops' buyers who bought in both."""
    pairs = shop_shared_buyers(tables, settings).withColumn(
        "likeness", F.expr(f"{FULL_LIKENESS} * shared_buyers div (buyers_a + buyers_b - shared_buyers)"))
    return pairs.select(F.explode(F.array(F.struct(F.col("shop_a").alias("shop_id"), F.col("shop_b").alias("other_id"), "likeness"),
                                          F.struct(F.col("shop_b").alias("shop_id"), F.col("shop_a").alias("other_id"), "likeness"))).alias("pair")).select("pair.*")


def offers_from_table(members: DataFrame, likeness: DataFrame, offers: int) -> DataFrame:
    """Offers for ``members`` (``member_id, shops``), with the likeness of all shops in every worker's memory.

    A member's scores are then the sum of a few rows of that table.
    """
    spark, pairs = members.sparkSession, likeness.toArrow()
    shop_ids, place = np.unique(pairs["shop_id"].to_numpy(), return_inverse=True)
    table = np.zeros((len(shop_ids), len(shop_ids)), np.int64)
    table[place, np.searchsorted(shop_ids, pairs["other_id"].to_numpy())] = pairs["likeness"].to_numpy()
    shared = spark.sparkContext.broadcast((shop_ids, table))

    def offered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shop_ids, table = shared.value
        order, most = np.arange(len(shop_ids)), min(offers, len(shop_ids))
        for batch in batches:
            found = [np.zeros((0, 4), np.int64)]
            bought, ends = batch["shops"].flatten().to_numpy(), np.cumsum(batch["shops"].value_lengths().to_numpy())
            known, bought = np.isin(bought, shop_ids), np.searchsorted(shop_ids, bought)
            for member, start, end in zip(batch["member_id"].to_pylist(), [0, *ends.tolist()], ends.tolist(), strict=False):
                own = bought[start:end][known[start:end]]
                if not len(own):  # no other shop shares a buyer with theirs
                    continue
                scores = table[own].sum(axis=0)
                scores[own] = 0
                ranked = scores * len(order) - order  # of equal scores, the smaller id is higher
                best = np.argpartition(ranked, -most)[-most:]
                best = best[np.argsort(-ranked[best])]
                best = best[scores[best] > 0]
                found.append(np.stack([np.full(len(best), member), order[1:len(best) + 1], shop_ids[best], scores[best]], axis=1))
            member_id, rank, shop_id, score = np.concatenate(found).T
            yield pa.RecordBatch.from_pydict({"member_id": member_id, "rank": rank.astype(np.int32), "shop_id": shop_id, "score": score})

    return members.mapInArrow(offered, "member_id bigint, rank int, shop_id bigint, score bigint")


def offers_from_joins(members: DataFrame, likeness: DataFrame, offers: int) -> DataFrame:
    """The same for any number of shops. Scores are worked out once per set of shops that members bought in."""
    sets = members.groupBy("shops").agg(F.min("member_id").alias("set_id"))
    own = likeness.select("shop_id", F.col("shop_id").alias("other_id"), F.lit(None).cast("bigint").alias("likeness")).distinct()
    scored = (sets.select("set_id", F.explode("shops").alias("shop_id")).join(likeness.unionByName(own), "shop_id")
              .groupBy("set_id", "other_id").agg(F.sum("likeness").alias("score"), F.bool_or(F.col("likeness").isNull()).alias("known"))
              .where("not known and score > 0"))
    best = Window.partitionBy("set_id").orderBy(F.desc("score"), "other_id")
    offered = (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= offers)
               .groupBy("set_id").agg(F.collect_list(F.struct("rank", F.col("other_id").alias("shop_id"), "score")).alias("offers")))
    return (members.join(sets.join(offered, "set_id").select("shops", "offers"), "shops")
            .select("member_id", F.inline("offers")))


def member_shop_offers(tables: LoyaltyTables, offers: int = 5, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per buying member, up to ``offers`` shops they have not bought in, best first.

    A shop scores the sum of its likeness to every shop the member bought in; shops that are like none
    of them are not offered, and equal scores go by the smaller id.
    """
    shops = shop_directory(tables.dimension("shop"), tables.dimension("mall"), settings.non_shop_ids)
    members = shop_buyers(tables, shops).groupBy("member_id").agg(F.sort_array(F.collect_set("shop_id")).alias("shops"))
    likeness = shop_likeness(tables, settings)
    # The row limit for broadcasts applies to the number of pairs of shops.
    if not tables.is_small("shop") or tables.shop.count() ** 2 > tables.broadcast_max_rows:
        return offers_from_joins(members, likeness, offers)
    # Members are small but cost much work, so their number of tasks is given and not left to their size.
    spark = tables.spark
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    return offers_from_table(members.repartition(tasks, "member_id"), likeness, offers)
