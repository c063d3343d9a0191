"""Who bought where in each week, kept so that distinct buyers never need the sales again.

Distinct buyers of several shops or weeks can't be added up from those of each. The store therefore keeps
the weeks themselves: one row per shop, member and 64 weeks, with a bit for every week in which the
member bought there. Rows of any shops and weeks combine by joining their bits, which is exact, and a
late or repeated sale sets a bit that is new or already there. Freezes and sites are applied when the
store is read, as they stand then.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, ReportSettings
from ..operators.dimensions import shop_sites
from ..operators.sales import TX, exclude_frozen, positive
from ..sources import LoyaltyTables
from .incremental import COMPACT_EVERY, Partials, read_partials, run_incremental, source_stream, state_dir

WEEKS_PARTIAL = Partials("shop_id bigint, member_id bigint, period int, bits bigint", ("shop_id", "member_id", "period"), (), (), ("bits",))

#: The Monday from which weeks are numbered.
FIRST_MONDAY = dt.date(1970, 1, 5)

#: Lengths in weeks of the spans for which buyers are reported.
SPANS = (1, 4, 52)


def week_number(day: Column) -> Column:
    return F.floor(F.datediff(day, F.lit(FIRST_MONDAY)) / 7).cast("int")


def weeks_of(bits: Column, period: Column) -> Column:
    """The numbers of the weeks whose bits are set, in order."""
    return F.transform(F.filter(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit(bits, bit) == 1), lambda bit: period * 64 + bit)


def buyer_week_store(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Take up newly arrived sales and return the store: ``shop_id, member_id, period, bits``."""
    state = state_dir(spark, "buyer_weeks", tables_dir, "purchase")

    def partial(batch: DataFrame, _batch_id: int) -> DataFrame:
        bought = positive(batch).where(F.col(TX).isNotNull() & F.col("member_id").isNotNull()).withColumn("week", week_number(F.col(TX)))
        return (bought.groupBy("shop_id", "member_id", F.floor(F.col("week") / 64).cast("int").alias("period"))
                .agg(F.bit_or(F.expr("shiftleft(1L, pmod(week, 64))")).alias("bits")))

    run_incremental(source_stream(spark, tables_dir, "purchase", files_per_batch), partial, state, WEEKS_PARTIAL, compact_every=compact_every)
    return WEEKS_PARTIAL.fold(read_partials(spark, state, WEEKS_PARTIAL))


def distinct_buyers(store: DataFrame, shop_ids: Sequence[int], first: dt.date, last: dt.date) -> int:
    """How many members bought at any of the shops in the weeks from that of ``first`` to that of ``last``."""
    asked = (F.sequence(*(week_number(F.lit(day)) for day in (first, last))))
    there = store.where(F.col("shop_id").isin(list(shop_ids)) & F.arrays_overlap(weeks_of(F.col("bits"), F.col("period")), asked))
    return there.select(F.count_distinct("member_id")).first()[0]


def buyers_by_week(store: DataFrame, tables: LoyaltyTables, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per shop, site and overall, for each week with a counted sale there: distinct buyers in the spans that end with it.

    A member is among a span's buyers from each week in which they buy until the span has passed. Only the
    weeks in which that begins or ends are counted; running totals give the buyers of every week.
    """
    sites = tables.bounded(shop_sites(tables.dimension("shop"), tables.dimension("mall"), settings.non_shop_ids), "shop")
    places = F.array(*[F.struct(F.lit(level).alias("level"), place.cast("bigint").alias("place_id"))
                       for level, place in (("shop", F.col("shop_id")), ("mall", F.col("mall_id")), ("all", F.lit(0)))])
    members = (exclude_frozen(store, tables.members).join(sites, "shop_id").select(F.explode(places).alias("place"), "member_id", "period", "bits")
               .groupBy("place", "member_id", "period").agg(F.bit_or("bits").alias("bits"))
               .groupBy("place", "member_id").agg(F.array_sort(F.flatten(F.collect_list(weeks_of(F.col("bits"), F.col("period"))))).alias("weeks")))
    weeks = F.col("weeks")

    def changes(span: int) -> Column:
        joins = F.filter(weeks, lambda week, n: (n == 0) | (week - F.get(weeks, n - 1) >= span))
        leaves = F.filter(weeks, lambda week, n: (n == F.size(weeks) - 1) | (F.get(weeks, n + 1) - week >= span))
        change = lambda week, by: F.struct(week.alias("week"), F.lit(span).alias("span"), F.lit(by).alias("by"))
        return F.concat(F.transform(joins, lambda week: change(week, 1)), F.transform(leaves, lambda week: change(week + span, -1)))

    per_week = members.select("place.*", F.explode(F.concat(*map(changes, SPANS))).alias("c")).groupBy("level", "place_id", "c.week").agg(
        *[F.sum(F.when(F.col("c.span") == span, F.col("c.by")).otherwise(0)).alias(f"buyers_{span}") for span in SPANS])
    upto = Window.partitionBy("level", "place_id").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_week.select("level", "place_id", F.date_add(F.lit(FIRST_MONDAY), F.col("week") * 7).alias("week_start"),
                            *[F.sum(f"buyers_{span}").over(upto).alias(f"buyers_{span}") for span in SPANS])
            .where("buyers_1 > 0"))
