"""Marketing views of the buying members: who buys, where, how often and what brings them back.

All of them look at the whole sales history. Copies of a delivered sales row count once; versions
of a sale that differ are separate rows, as in the tenant report's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, ReportSettings
from ..operators.dimensions import shop_directory
from ..operators.members import with_signup_time
from ..operators.sales import AMT, COPY_KEY, TX, exclude_frozen, positive
from ..sources import LoyaltyTables

SCORES = 5

# The values of each measure are ranked in about this many ranges, so that no task sorts them all.
RANGES = 256


def _money(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0)).cast("decimal(28,2)")


def _timed_sales(tables: LoyaltyTables) -> DataFrame:
    """Positive sales with a time, frozen members included."""
    return positive(tables.purchase).where(F.col(TX).isNotNull())


def _distinct_sales(tables: LoyaltyTables) -> DataFrame:
    return _timed_sales(tables).select(*COPY_KEY).distinct()


def score_limits(measured: DataFrame, measures: dict[str, Column]) -> dict[str, list[int | None]]:
    """For each whole-numbered measure, the values that a row must exceed for the scores 2, 3, ...

    A row scores ``s + 1`` or more if at least ``s`` fifths of all rows have a smaller value, that
    is, if its value exceeds the one at that place of the sorted column. Equal values are counted
    together first; ranges of values then give each row count below a value without a global sort.
    """
    values = (measured.select(F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("bigint").alias("value"))
                                                  for name, value in measures.items()])).alias("m"))
              .select("m.*").groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n")))
    steps = [k / RANGES for k in range(1, RANGES)]
    bounds = values.groupBy("measure").agg(F.percentile_approx("value", steps).alias("bounds"))
    ranged = (values.join(F.broadcast(bounds), "measure")
              .withColumn("range", F.size(F.filter("bounds", lambda b: b < F.col("value")))).drop("bounds"))
    sizes = ranged.groupBy("measure", "range").agg(F.sum("n").alias("size"))  # at most RANGES rows per measure
    in_order = Window.partitionBy("measure").orderBy("range")
    before = sizes.select("measure", "range", (F.sum("size").over(in_order) - F.col("size")).alias("before"),
                          F.sum("size").over(Window.partitionBy("measure")).alias("total"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("measure", "range").orderBy("value"))
    placed = ranged.join(F.broadcast(before), ["measure", "range"]).withColumn("upto", upto)
    limits = placed.groupBy("measure").agg(*[
        F.min(F.when(F.col("upto") * SCORES >= F.col("total") * s, F.col("value"))).alias(f"limit_{s}") for s in range(1, SCORES)])
    found = {row["measure"]: list(row)[1:] for row in limits.collect()}  # one row per measure
    return {name: found.get(name, [None] * (SCORES - 1)) for name in measures}


def member_rfm_scores(tables: LoyaltyTables) -> DataFrame:
    """Per buying member: last purchase, transactions and spend, each scored from 1 to 5.

    A score of 5 means that at least four fifths of the buying members have a smaller value. Equal
    values score alike. Sales without a card are left out.
    """
    totals = _distinct_sales(tables).where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.max(TX).alias("last_purchase"), F.count(F.lit(1)).alias("transactions"), _money(F.sum(AMT)).alias("amount"))
    totals = exclude_frozen(totals, tables.members)
    # Built from its parts, a time without a zone reads the same in every session.
    day_seconds = F.hour("last_purchase") * 3600 + F.minute("last_purchase") * 60 + F.extract(F.lit("SECOND"), "last_purchase")
    measures = {"recency_score": (F.datediff("last_purchase", F.lit("1970-01-01").cast("date")).cast("bigint") * 86400 + day_seconds) * 1_000_000,
                "frequency_score": F.col("transactions"), "spend_score": F.col("amount") * 100}
    limits = score_limits(totals, measures)

    def score(name: str) -> Column:
        passed = F.lit(1)
        for limit in limits[name]:
            passed = passed + F.when(measures[name].cast("bigint") > F.lit(limit).cast("bigint"), 1).otherwise(0)
        return passed.cast("int").alias(name)

    return totals.select("member_id", "last_purchase", "transactions", "amount", *[score(name) for name in measures])


def shop_buyers(tables: LoyaltyTables, shops: DataFrame) -> DataFrame:
    """``shop_id, member_id``: who bought in each of ``shops``, a selection of the shop table."""
    visits = (_timed_sales(tables).where(F.col("member_id").isNotNull()).select("shop_id", "member_id").distinct()
              .join(tables.bounded(shops.select("shop_id"), "shop"), "shop_id", "left_semi"))
    return exclude_frozen(visits, tables.members)


def shop_shared_buyers(tables: LoyaltyTables, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """For every two shops with a common buyer: the members who bought in both, and in each.

    Members who bought in the same set of shops are counted together, so the pairs of shops are
    listed once per set instead of once per member. A set is no longer than the shop table.
    """
    shops = shop_directory(tables.dimension("shop"), tables.dimension("mall"), settings.non_shop_ids)
    sets = (shop_buyers(tables, shops).groupBy("member_id").agg(F.sort_array(F.collect_set("shop_id")).alias("shops"))
            .groupBy("shops").agg(F.count(F.lit(1)).alias("members")))
    pairs = (sets.select("members", "shops", F.posexplode("shops").alias("place", "shop_a"))
             .select("members", "shop_a", F.explode(F.expr("slice(shops, place + 1, size(shops))")).alias("shop_b"))
             .groupBy("shop_a", "shop_b").agg(F.sum("members").alias("shared_buyers")))
    buyers = pairs.where("shop_a = shop_b")  # a shop with itself: all its buyers
    return (pairs.where("shop_a < shop_b")
            .join(buyers.select("shop_a", F.col("shared_buyers").alias("buyers_a")), "shop_a")
            .join(buyers.select("shop_b", F.col("shared_buyers").alias("buyers_b")), "shop_b")
            .select("shop_a", "shop_b", "shared_buyers", "buyers_a", "buyers_b"))


def shop_points_coverage(tables: LoyaltyTables) -> DataFrame:
    """Per shop and month: the members' counted sales, those credited with points, and the points.

    A sale counts once per shop and month, however often and in however many versions it arrived.
    Points count whenever they were credited; repeated point rows add up.
    """
    sales = _timed_sales(tables).where(F.col("member_id").isNotNull()).select(
        "shop_id", F.trunc(TX, "month").alias("sale_month"), "sales_id", "member_id")
    sales = exclude_frozen(sales, tables.members).select("shop_id", "sale_month", "sales_id").distinct()
    credited = exclude_frozen(tables.point_issue.select("sales_id", "member_id", "point"), tables.members).groupBy("sales_id").agg(
        F.coalesce(F.sum("point"), F.lit(0)).alias("points"))
    return sales.join(credited, "sales_id", "left").groupBy("shop_id", "sale_month").agg(
        F.count("sales_id").alias("sales"), F.count("points").alias("credited_sales"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("points"))


def coupon_campaign_results(tables: LoyaltyTables) -> DataFrame:
    """Per coupon type and month of issue: coupons issued and redeemed, and the sales they were used on.

    A sale with several coupons of one type and month counts once there.
    """
    coupons = tables.coupon.withColumns({"issue_month": F.trunc("issued_datetime", "month"),
                                         "is_redeemed": F.col("coupon_redeem_datetime").isNotNull()})
    campaign = ["coupon_type", "issue_month"]
    issued = coupons.groupBy(*campaign).agg(
        F.count(F.lit(1)).alias("issued"), F.count_if("is_redeemed").alias("redeemed"),
        F.sum(F.when(F.col("is_redeemed"), F.col("coupon_value"))).alias("redeemed_value"),
        F.lit(0).cast("bigint").alias("transactions"), F.lit(None).cast("decimal(38,2)").alias("amount"))
    used_on = coupons.where("is_redeemed and redeem_sales_id is not null").select(*campaign, F.col("redeem_sales_id").alias("sales_id")).distinct()
    # Few sales carry a coupon, so these are picked before copies are removed.
    with_coupon = _timed_sales(tables).select(*COPY_KEY).join(used_on.select("sales_id"), "sales_id", "left_semi").distinct()
    sales = exclude_frozen(with_coupon, tables.members)
    used = used_on.join(sales, "sales_id").groupBy(*campaign).agg(F.count(F.lit(1)).alias("transactions"), F.sum(AMT).alias("amount"))
    both = issued.unionByName(used, allowMissingColumns=True).groupBy(*campaign)
    return both.agg(F.sum("issued").alias("issued"), F.sum("redeemed").alias("redeemed"), _money(F.sum("redeemed_value")).alias("redeemed_value"),
                    F.sum("transactions").alias("transactions"), _money(F.sum("amount")).alias("amount"))


def signup_cohort_retention(tables: LoyaltyTables, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per reported channel and month of sign-up: how many members buy in each later month, and their spend.

    ``members`` is the size of the whole cohort, frozen members included. Month 0 always has a row;
    sales before the month of sign-up are ignored.
    """
    members = with_signup_time(tables.loyalty_member).where(
        F.col("signup_time").isNotNull() & F.col("member_source").isin(list(settings.channel_codes))).select(
        "member_id", "member_source", F.trunc("signup_time", "month").alias("signup_month"))
    cohort = ["member_source", "signup_month"]
    sizes = members.groupBy(*cohort).agg(F.count(F.lit(1)).alias("members"))
    monthly = (_distinct_sales(tables).where(F.col("member_id").isNotNull())
               .groupBy("member_id", F.trunc(TX, "month").alias("sale_month")).agg(F.sum(AMT).alias("amount")))
    bought = (exclude_frozen(monthly, tables.members).join(members, "member_id")
              .withColumn("months_since", F.months_between("sale_month", "signup_month").cast("int")).where("months_since >= 0")
              .groupBy(*cohort, "months_since").agg(F.count(F.lit(1)).alias("buyers"), F.sum("amount").alias("amount")))
    starts = sizes.select(*cohort, F.lit(0).alias("months_since"), F.lit(0).cast("bigint").alias("buyers"), F.lit(None).cast("decimal(38,2)").alias("amount"))
    rows = bought.unionByName(starts).groupBy(*cohort, "months_since").agg(F.sum("buyers").alias("buyers"), _money(F.sum("amount")).alias("amount"))
    return rows.join(sizes, cohort).select(*cohort, "months_since", "members", "buyers", "amount")
