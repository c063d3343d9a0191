"""A maintained store of first purchases, so that all-time buyer counts need not read all sales.

The store keeps the earliest positive sale of every shop and member. Each update reads only the
sales files that have arrived since the last one. An earlier sale that arrives late lowers the
stored time, and a repeated row changes nothing. Freezes and the shops' sites are applied when the
store is read, as they stand then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, ReportSettings
from ..operators.sales import TX, exclude_frozen, in_range, positive
from ..sources import LoyaltyTables
from .incremental import COMPACT_EVERY, Partials, read_partials, run_incremental, source_stream, state_dir

FIRST_PARTIAL = Partials("shop_id bigint, member_id bigint, first_purchase timestamp_ntz", ("shop_id", "member_id"), (), ("first_purchase",))


def first_purchase_store(spark: SparkSession, tables_dir: str, settings: ReportSettings = DEFAULT_SETTINGS,
                         files_per_batch: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Take up newly arrived sales and return the first counted purchase per place and member.

    ``level`` is ``shop`` for every shop id that sales name, and ``mall`` for the sites of the shops
    that the mall report counts.
    """
    state = state_dir(spark, "first_purchases", tables_dir, "purchase")

    def partial(batch: DataFrame, _batch_id: int) -> DataFrame:
        rows = positive(batch).where(F.col(TX).isNotNull() & F.col("member_id").isNotNull())
        return rows.groupBy("shop_id", "member_id").agg(F.min(TX).alias("first_purchase"))

    run_incremental(source_stream(spark, tables_dir, "purchase", files_per_batch), partial, state, FIRST_PARTIAL, compact_every=compact_every)
    tables = LoyaltyTables.from_folder(spark, tables_dir)
    firsts = exclude_frozen(FIRST_PARTIAL.fold(read_partials(spark, state, FIRST_PARTIAL)), tables.members)
    sites = (tables.dimension("shop").where(~F.col("shop_id").isin(list(settings.non_shop_ids)))
             .join(tables.dimension("mall").select("mall_id"), "mall_id").select("shop_id", "mall_id"))
    of_malls = (firsts.join(tables.bounded(sites, "shop"), "shop_id").groupBy(F.col("mall_id").alias("place_id"), "member_id")
                .agg(F.min("first_purchase").alias("first_purchase")))
    columns = ["level", "place_id", "member_id", "first_purchase"]
    return (firsts.withColumnRenamed("shop_id", "place_id").withColumn("level", F.lit("shop")).select(columns)
            .unionByName(of_malls.withColumn("level", F.lit("mall")).select(columns)))


def buyers_so_far(store: DataFrame, mall: DataFrame, end: dt.date) -> DataFrame:
    """All-time distinct buyers per mall name before ``end``, from the store."""
    names = mall.select(F.col("mall_id").alias("place_id"), F.col("name_sc").alias("mall_name"))
    return (store.where((F.col("level") == "mall") & in_range(F.col("first_purchase"), None, end)).join(names, "place_id")
            .select("mall_name", "member_id").distinct().groupBy("mall_name").agg(F.count("member_id").alias("cum_unique_purchaser")))
