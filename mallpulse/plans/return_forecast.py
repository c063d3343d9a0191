"""How likely members are to buy again soon, learned from who came back before.

The same few measures of a member's purchases are taken at several earlier days, when it is already known
who returned. Measures are rounded to steps, so members with the same steps are counted together and the
model is fitted on these counts, whose number does not grow with the members.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sales import COPY_KEY, TX, exclude_frozen, in_range, positive
from ..sources import LoyaltyTables

#: Earlier days to learn from, one horizon apart. The fourth of 90 days lies in the same season a year before.
EARLIER_DAYS = 4

MEASURES = ("usual_purchases", "recent_purchases", "days_since_last")


def _members_on(sales: DataFrame, days: list[dt.date], horizon: int, opened: dt.date) -> DataFrame:
    """``day, member_id``, the measures and ``returned`` for every member who had bought before each of ``days``.

    Measures use sales dated and delivered before the day. Purchases usual in one horizon are those since
    ``opened``, the first day with sales, so that days early and late in the history compare. ``returned`` tells whether a sale in ``sales``
    falls within the horizon from the day on.
    """
    day, arrived = F.col("day"), F.col("created_datetime")
    start = day.cast("timestamp_ntz")
    known = (F.col(TX) < start) & F.coalesce(arrived < start, F.lit(False))
    after = (F.col(TX) >= start) & (F.col(TX) < F.date_add(day, horizon).cast("timestamp_ntz"))
    ago = F.when(known, F.datediff(day, TX))
    per_day = sales.withColumn("day", F.explode(F.array(*[F.lit(d) for d in days]))).where(known | after)
    totals = per_day.groupBy("day", "member_id").agg(
        F.count(ago).alias("purchases"), F.count_if(ago <= horizon).alias("recent_purchases"),
        F.min(ago).alias("days_since_last"), F.bool_or(after).alias("returned")).where("purchases > 0")
    usual = F.col("purchases") * horizon / F.greatest(F.datediff("day", F.lit(opened)), F.lit(horizon))
    # Eighths of the logarithm to base two.
    return totals.withColumn("usual_purchases", usual).select(
        "day", "member_id", "returned", *[(F.round(F.log2(F.col(name) + 1) * 8) / 8).alias(name) for name in MEASURES])


def member_return_forecast(tables: LoyaltyTables, as_of: dt.date, horizon: int = 90) -> DataFrame:
    """``member_id, return_probability``: the chance of a purchase within ``horizon`` days from ``as_of`` on.

    Every member with a purchase known before ``as_of`` has a row. Nothing dated or delivered later has an
    influence. Without earlier returns to learn from, all members get the same chance.
    """
    if horizon <= 0:
        raise ValueError(f"horizon must be positive, got {horizon!r}")
    sales = positive(tables.purchase).where(F.col("member_id").isNotNull() & in_range(F.col(TX), None, as_of) & in_range(F.col("created_datetime"), None, as_of))
    sales = exclude_frozen(sales.select(*COPY_KEY).distinct(), tables.members)
    opened = sales.select(F.to_date(F.min(TX))).first()[0] or as_of
    earlier = [as_of - dt.timedelta(days=horizon * n) for n in range(1, EARLIER_DAYS + 1)]
    counted = _members_on(sales, earlier, horizon, opened).groupBy(*MEASURES, F.col("returned").cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    # One member of each kind to start with, so that there is always something to learn from.
    start = tables.spark.range(2).select(*[F.lit(0.0).alias(name) for name in MEASURES], F.col("id").cast("double").alias("label"), F.lit(1.0).alias("weight"))
    vectors = VectorAssembler(inputCols=list(MEASURES), outputCol="features")
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(vectors.transform(counted.unionByName(start)))
    now = vectors.transform(_members_on(sales, [as_of], horizon, opened))
    return model.transform(now).select("member_id", vector_to_array("probability")[1].alias("return_probability"))
