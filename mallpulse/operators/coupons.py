"""Coupons redeemed on sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sales import in_range


def redeemed_sales_ids(coupon: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct sales ids on which a coupon was redeemed in ``[start, end)``.

    Coupons without a sales id (redeemed at the desk) name no sale and are skipped.
    """
    return (coupon.where(F.col("redeem_sales_id").isNotNull()
                         & in_range(F.col("coupon_redeem_datetime"), start, end))
            .select(F.col("redeem_sales_id").alias("sales_id"))
            .distinct())


def without_coupon_sales(sales: DataFrame, redeemed: DataFrame) -> DataFrame:
    """Sales rows whose ``sales_id`` carries no redeemed coupon; repeats stay repeated."""
    return sales.join(redeemed, "sales_id", "left_anti")


def coupon_split(sales: DataFrame, redeemed: DataFrame) -> DataFrame:
    """Per mall name: transactions and spend of sales carrying a redeemed coupon and of the rest.

    A sale with several coupons counts once; amounts with no rows are 0.
    """
    flagged = sales.join(redeemed.withColumn("has_coupon", F.lit(True)), "sales_id", "left")
    coupon = F.coalesce(F.col("has_coupon"), F.lit(False))
    amount = F.col("sales_settlement_amount")
    zero = F.lit(0).cast("decimal(28,2)")
    return flagged.groupBy("mall_name").agg(
        F.count(F.when(coupon, 1)).cast("bigint").alias("coupon_transactions"),
        F.coalesce(F.sum(F.when(coupon, amount)).cast("decimal(28,2)"), zero).alias("coupon_amount"),
        F.count(F.when(~coupon, 1)).cast("bigint").alias("other_transactions"),
        F.coalesce(F.sum(F.when(~coupon, amount)).cast("decimal(28,2)"), zero).alias("other_amount"),
    )
