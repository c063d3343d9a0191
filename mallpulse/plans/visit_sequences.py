"""Orders in which many members come to visit shops.

A member follows a sequence of shops if they visited them in that order, whatever else they visited in
between. Sequences grow by one shop at a time: a longer one can only be frequent if it stays so without
its first and without its last shop. For each member it is enough to know the earliest time at which a
sequence can be complete, because whatever can follow a later completion can follow that one too.

One card may hold a large part of all visits, so no task takes all visits of a member. The step to the
next shop looks up the first visit of each later day, and only among visits on the day itself one by one.
"""

from __future__ import annotations

import uuid
from decimal import ROUND_CEILING, Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, ReportSettings
from ..operators.sales import TX, exclude_frozen, positive
from ..session import output_dir
from ..sources import LoyaltyTables


def member_visits(tables: LoyaltyTables, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The times at which members bought in each shop, known to the programme or not, each once."""
    bought = positive(tables.purchase).where(F.col(TX).isNotNull() & F.col("member_id").isNotNull() & ~F.col("shop_id").isin(list(settings.non_shop_ids)))
    return exclude_frozen(bought.select("member_id", "shop_id", F.col(TX).alias("time")).distinct(), tables.members)


def frequent_sequences(visits: DataFrame, share: str | float, folder: str) -> DataFrame:
    """``shops, members``: the sequences of two or more different shops that ``share`` of all members follow.

    ``visits`` has ``member_id, shop_id, time``, and ``share`` is above zero. Members followed so far are
    stored under ``folder``, one table for each length, so each length starts from files.
    """
    if not 0 < float(share) <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share!r}")
    spark = visits.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    days = stored(visits.groupBy("member_id", "shop_id", F.to_date("time").alias("day"))
                  .agg(F.sort_array(F.collect_set("time")).alias("times")), "days")
    members = days.select(F.count_distinct("member_id")).first()[0]
    least = max(int((Decimal(str(share)) * members).to_integral_value(ROUND_CEILING)), 1)

    def often(followed: DataFrame) -> DataFrame:
        return followed.groupBy("shops").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") >= least)

    places = days.groupBy("member_id", "shop_id").agg(F.sort_array(F.collect_list(F.col("times")[0])).alias("firsts"))
    shops = places.groupBy("shop_id").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") >= least)
    places = stored(places.join(shops, "shop_id", "left_semi"), "places")
    # Visits after the first on the same day; few members have any.
    repeats = days.where(F.size("times") > 1).withColumnRenamed("times", "that_day")
    followed = places.select("member_id", F.array("shop_id").alias("shops"), F.col("firsts")[0].alias("done"))

    found, length = [], 1
    while True:
        if length == 1:
            tries = followed.join(places, "member_id").where(F.col("shop_id") != F.col("shops")[0])
        else:
            ends = found[-1].select(F.expr("slice(shops, 1, size(shops) - 1)").alias("middle"), F.element_at("shops", -1).alias("shop_id"))
            longer = (found[-1].select("shops", F.expr("slice(shops, 2, size(shops) - 1)").alias("middle")).join(ends, "middle")
                      .where(~F.array_contains("shops", F.col("shop_id"))).select("shops", "shop_id"))
            tries = followed.join(longer, "shops").join(places, ["member_id", "shop_id"])
        later = tries.select("member_id", "shops", "shop_id", "done", F.to_date("done").alias("day"),
                             F.array_min(F.filter("firsts", lambda time: time > F.col("done"))).alias("later"))
        same_day = F.array_min(F.filter("that_day", lambda time: time > F.col("done")))
        reached = (later.join(repeats, ["member_id", "shop_id", "day"], "left")
                   .select("member_id", F.concat("shops", F.array("shop_id")).alias("shops"), F.least("later", same_day).alias("done"))
                   .where(F.col("done").isNotNull()))
        length += 1
        followed = stored(reached, f"followed-{length}")
        found.append(stored(often(followed), f"frequent-{length}"))
        if found[-1].isEmpty():
            return reduce(DataFrame.unionByName, found)
        followed = followed.join(found[-1], "shops", "left_semi")


def visit_sequences(tables: LoyaltyTables, share: str | float = "0.01", settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sequences of two or more shops that at least ``share`` of the members with a visit follow.

    Each member counts once for a sequence, and times must strictly increase along it. Sequences may
    have any length. Without sales there are none.
    """
    folder = output_dir(tables.spark, f"visit_sequences/{uuid.uuid4().hex}")
    return frequent_sequences(member_visits(tables, settings), share, folder)
