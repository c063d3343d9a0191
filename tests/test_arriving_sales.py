"""Trips and alerts kept current: sales in any order, restarts, and table folders written anew."""

import os

import pytest
from pyspark.sql import functions as F

from mallpulse.streaming.shopping_trips import shopping_trips
from mallpulse.streaming.uncredited_sales import uncredited_sales_alerts
from mallpulse.streaming.views import streaming_daily_signups, streaming_mall_daily_sales, streaming_point_totals

from .compare import rows_of_spark
from .test_first_purchases import _folder


@pytest.fixture
def growing(spark, sf0001):
    """A folder of tables with the first sales only, and those that arrive later, late ones and repeats among them."""
    sales, members = (spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")) for name in ("purchase", "loyalty_member"))
    spring = F.col("created_datetime") < "2015-06-01"
    root = _folder(spark, sf0001, sales.where(spring), members)
    spark.read.parquet(os.path.join(sf0001, "point_issue.parquet")).write.parquet(os.path.join(root, "point_issue"))
    return root, [sales.where(~spring & (F.col("sales_id") % 2 == 0)), sales.where(~spring & (F.col("sales_id") % 2 == 1)), sales.where(spring)]


@pytest.mark.parametrize("view", [shopping_trips, uncredited_sales_alerts])
def test_arrival_in_parts_equals_all_at_once(spark, sf0001, growing, view):
    root, parts = growing
    sizes = [view(spark, root, compact_every=2).count()]
    for part in parts:
        part.write.mode("append").parquet(os.path.join(root, "purchase"))
        sizes.append(view(spark, root, compact_every=2).count())
    assert sizes[0] < sizes[1] < sizes[2] == sizes[3]
    assert sorted(rows_of_spark(view(spark, root)), key=repr) == sorted(rows_of_spark(view(spark, sf0001)), key=repr)


@pytest.mark.parametrize("view, table", [(streaming_daily_signups, "loyalty_member"), (streaming_mall_daily_sales, "purchase"), (streaming_point_totals, "point_issue")])
def test_a_table_written_anew_counts_once(spark, growing, view, table):
    root, _ = growing
    path = os.path.join(root, table)
    before = sorted(rows_of_spark(view(spark, root)), key=repr)
    copy = os.path.join(root, "copy")
    spark.read.parquet(path).write.parquet(copy)
    spark.read.parquet(copy).write.mode("overwrite").parquet(path)
    assert sorted(rows_of_spark(view(spark, root)), key=repr) == before
