"""Loyalty points credited on sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .sales import exclude_frozen, in_range


def point_issues(point_issue: DataFrame, member: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Point rows created in ``[start, end)`` whose member is not frozen (NULL member kept).

    Columns ``sales_id`` and ``point_issue``; reversals stay negative and repeats stay.
    """
    rows = point_issue.where(in_range(F.col("created_datetime"), start, end))
    return exclude_frozen(rows, member).select("sales_id", F.col("point").alias("point_issue"))


def points_per_sale(points: DataFrame) -> DataFrame:
    """Total points and number of point rows per ``sales_id`` of :func:`point_issues`."""
    return points.groupBy("sales_id").agg(F.sum("point_issue").alias("points"),
                                          F.count(F.lit(1)).alias("point_rows"))


def points_by_mall(window_sales: DataFrame, per_sale: DataFrame) -> DataFrame:
    """Per mall name: for each window sale row, the points of its sales id, summed.

    A repeated sale row adds its points again. One row per name with a matched point row.
    """
    return (window_sales.select("sales_id", "mall_name")
            .join(per_sale, "sales_id", "inner")
            .groupBy("mall_name")
            .agg(F.sum("points").cast("bigint").alias("total_point_issue")))


def duplicate_point_issues(points: DataFrame) -> DataFrame:
    """Sales ids credited by more than one of the given point rows."""
    return (points.groupBy("sales_id").agg(F.count(F.lit(1)).alias("point_rows"))
            .where(F.col("point_rows") > 1)
            .select("sales_id", F.col("point_rows").cast("bigint").alias("point_rows")))


def points_reversals(point_issue: DataFrame) -> DataFrame:
    """Which earlier credits each reversal takes back, oldest first.

    A member's rows follow their time of creation, credits first at equal times. A credit gives up to its
    points, and a reversal beyond what is left has one more row, without a credit, for the rest.
    Repeated rows all count; rows without a member or points do not.

    Lay a member's credits end to end: reversals then take one stretch after the other. Where a stretch
    starts follows from running totals, taken per day first and then over days, so that no task has to
    sort all rows of a very busy card. Stretches meet credits in ranges about as long as the member's
    average credit.
    """
    credit, owed = F.greatest("point", F.lit(0)), F.greatest(-F.col("point"), F.lit(0))
    rows = (point_issue.where("member_id is not null and point != 0")
            .select("member_id", "sales_id", "created_datetime", "issue_type", "point", F.to_date("created_datetime").alias("day"),
                    credit.alias("credit"), owed.alias("reversal")))
    so_far = (Window.partitionBy("member_id", "day").orderBy("created_datetime", F.col("point") < 0, "sales_id", "issue_type", "point")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # ``balance`` counts reversals minus credits; its highest value so far, if above zero, is what could not be taken back.
    rows = rows.withColumns({"credits": F.sum("credit").over(so_far), "balance": F.sum(F.col("reversal") - F.col("credit")).over(so_far)})
    rows = rows.withColumn("peak", F.max("balance").over(so_far))
    rows = rows.withColumn("peak_before", F.max("balance").over(so_far.rowsBetween(Window.unboundedPreceding, -1)))

    days = rows.groupBy("member_id", "day").agg(F.sum("credit").alias("c"), F.sum(F.col("reversal") - F.col("credit")).alias("b"),
                                                F.max("balance").alias("p"), F.count_if(F.col("credit") > 0).alias("n"))
    earlier = Window.partitionBy("member_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("member_id")
    zero = F.lit(0).cast("bigint")
    days = days.withColumns({"day_credits": F.coalesce(F.sum("c").over(earlier), zero), "day_balance": F.coalesce(F.sum("b").over(earlier), zero),
                             "width": F.greatest(F.ceil(F.sum("c").over(whole) / F.greatest(F.sum("n").over(whole), F.lit(1))), F.lit(1)).cast("bigint")})
    days = days.withColumn("day_peak", F.greatest(F.coalesce(F.max(F.col("day_balance") + F.col("p")).over(earlier), zero), zero))

    placed = rows.join(days.select("member_id", "day", "day_credits", "day_balance", "day_peak", "width"), ["member_id", "day"])
    short = lambda peak: F.greatest("day_peak", F.col("day_balance") + F.coalesce(F.col(peak), F.lit(-2**62)))
    upto = F.col("day_credits") + F.col("credits")
    taken = upto + F.col("day_balance") + F.col("balance")  # all reversals so far, whether covered or not
    placed = placed.select("member_id", "sales_id", "created_datetime", "width", "credit", "reversal", upto.alias("credit_end"),
                           (taken - short("peak")).alias("taken_end"), (taken - F.col("reversal") - short("peak_before")).alias("taken_start"))

    def ranges(start: str, end: str):
        return F.explode(F.sequence(F.floor(F.col(start) / F.col("width")), F.floor((F.col(end) - 1) / F.col("width")))).alias("range")

    credits = (placed.where("credit > 0").withColumn("credit_start", F.col("credit_end") - F.col("credit"))
               .select("member_id", F.col("sales_id").alias("credit_sales_id"), F.col("created_datetime").alias("credit_datetime"),
                       "credit_start", "credit_end", ranges("credit_start", "credit_end")))
    reversals = placed.where("reversal > 0").select("member_id", F.col("sales_id").alias("reversal_sales_id"), F.col("created_datetime").alias("reversal_datetime"),
                                                    "width", "reversal", "taken_start", "taken_end")
    start, end = F.greatest("credit_start", "taken_start"), F.least("credit_end", "taken_end")
    columns = ["member_id", "reversal_sales_id", "reversal_datetime", "credit_sales_id", "credit_datetime", "points_taken"]
    covered = (reversals.where("taken_end > taken_start").withColumn("range", ranges("taken_start", "taken_end"))
               .join(credits, ["member_id", "range"])
               .where((end > start) & (F.floor(start / F.col("width")) == F.col("range")))  # each pair once, in the range where they first meet
               .withColumn("points_taken", end - start).select(columns))
    rest = F.col("reversal") - (F.col("taken_end") - F.col("taken_start"))
    uncovered = (reversals.where(rest > 0).withColumns({"credit_sales_id": F.lit(None).cast("bigint"), "credit_datetime": F.lit(None).cast("timestamp_ntz"),
                                                        "points_taken": rest}).select(columns))
    return covered.unionByName(uncovered)
