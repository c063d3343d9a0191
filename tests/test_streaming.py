"""Streaming views resume where they stopped and agree with a batch computation."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mallpulse.streaming import views

from .compare import rows_of_spark


@pytest.fixture()
def arriving(spark, sf0001):
    """A table folder whose sales and point rows arrive as separate files."""
    root = tempfile.mkdtemp(prefix="arrive-")
    for name in ("loyalty_member", "mall", "shop", "shop_category", "contract", "contract_shop_mapping"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.parquet(os.path.join(root, name))
    purchase = spark.read.parquet(os.path.join(sf0001, "purchase.parquet"))
    points = spark.read.parquet(os.path.join(sf0001, "point_issue.parquet"))
    return root, purchase, points


def _arrive(df, folder, part, of):
    """Append the ``part``-th of ``of`` slices of ``df`` (by row hash) as new files."""
    df.where(F.abs(F.hash(*df.columns)) % of == part).coalesce(1).write.mode("append").parquet(folder)


def test_restart_neither_loses_nor_double_counts(spark, arriving):
    root, purchase, points = arriving
    target = os.path.join(root, "purchase")
    _arrive(purchase, target, 0, 3)
    _arrive(purchase, target, 1, 3)
    first = rows_of_spark(views.streaming_shop_running_kpis(spark, root))
    _arrive(purchase, target, 2, 3)
    # Re-deliver the first slice: the history must count those rows once.
    _arrive(purchase, target, 0, 3)
    resumed = views.streaming_shop_running_kpis(spark, root)
    again = views.streaming_shop_running_kpis(spark, root)
    assert sorted(rows_of_spark(resumed)) == sorted(rows_of_spark(again))
    assert sorted(rows_of_spark(resumed)) != sorted(first)

    batch = views.streaming_shop_running_kpis(spark, _copy_all(spark, root, purchase))
    assert sorted(rows_of_spark(resumed)) == sorted(rows_of_spark(batch))


def _copy_all(spark, root, purchase):
    other = tempfile.mkdtemp(prefix="arrive-all-")
    for name in ("loyalty_member", "mall", "shop", "shop_category", "contract", "contract_shop_mapping"):
        spark.read.parquet(os.path.join(root, name)).write.parquet(os.path.join(other, name))
    purchase.write.parquet(os.path.join(other, "purchase"))
    return other


def test_dedup_history_keeps_each_row_once(spark, arriving):
    root, purchase, _ = arriving
    target = os.path.join(root, "purchase")
    _arrive(purchase, target, 0, 2)
    views.streaming_purchase_dedup(spark, root)
    _arrive(purchase, target, 1, 2)
    _arrive(purchase, target, 1, 2)
    history = views.streaming_purchase_dedup(spark, root)
    assert history.count() == purchase.distinct().count()
    assert history.distinct().count() == history.count()


def test_point_totals_count_late_files(spark, arriving):
    root, _, points = arriving
    target = os.path.join(root, "point_issue")
    _arrive(points, target, 0, 2)
    views.streaming_point_totals(spark, root)
    _arrive(points, target, 1, 2)
    totals = views.streaming_point_totals(spark, root)
    assert totals.agg(F.sum("point_rows")).first()[0] == points.count()
    assert totals.agg(F.sum("points")).first()[0] == points.agg(F.sum("point")).first()[0]


def test_folded_partials_give_the_same_totals(spark, arriving):
    root, _, points = arriving
    target = os.path.join(root, "point_issue")
    for part in range(5):
        _arrive(points, target, part, 5)
    folded = views.streaming_point_totals(spark, root, files_per_batch=1, compact_every=2)
    streams = os.path.join(spark.conf.get("spark.mallpulse.output.dir"), "streams")
    folds = [d for d, _, _ in os.walk(streams) if os.path.basename(d).startswith("upto=")]
    assert folds, "five one-file batches with a fold every two batches write at least one fold"
    expected = (points.groupBy(F.to_date("created_datetime").alias("issue_date"), "issue_type")
                .agg(F.count(F.lit(1)).alias("point_rows"), F.sum("point").alias("points"),
                     F.count_distinct("member_id").alias("members")))
    assert sorted(rows_of_spark(folded)) == sorted(rows_of_spark(expected))


def test_a_changed_fold_interval_keeps_earlier_totals(spark, arriving):
    root, _, points = arriving
    target = os.path.join(root, "point_issue")
    for interval in (2, 5, 3):
        for part in range(4):
            _arrive(points, target, part, 4)
        totals = views.streaming_point_totals(spark, root, files_per_batch=1, compact_every=interval)
    assert totals.agg(F.sum("point_rows")).first()[0] == 3 * points.count()


def test_a_batch_of_known_rows_does_not_stop_the_stream(spark, arriving):
    root, purchase, _ = arriving
    target = os.path.join(root, "purchase")
    _arrive(purchase, target, 0, 1)
    first = sorted(rows_of_spark(views.streaming_shop_running_kpis(spark, root)))
    _arrive(purchase, target, 0, 1)
    assert sorted(rows_of_spark(views.streaming_shop_running_kpis(spark, root))) == first
    assert sorted(rows_of_spark(views.streaming_shop_running_kpis(spark, root))) == first


def test_a_replaced_single_file_is_read_again(spark, arriving, sf0001):
    root, table = arriving[0], pq.read_table(os.path.join(sf0001, "point_issue.parquet"))
    file = os.path.join(root, "point_issue.parquet")
    for rows in (100, len(table)):
        pq.write_table(table.slice(0, rows), file)
        totals = views.streaming_point_totals(spark, root)
        assert totals.agg(F.sum("point_rows")).first()[0] == rows


def test_daily_views_resume_after_a_restart(spark, arriving):
    root, purchase, _ = arriving
    target = os.path.join(root, "purchase")
    _arrive(purchase, target, 0, 2)
    views.streaming_mall_daily_sales(spark, root)
    _arrive(purchase, target, 1, 2)
    resumed = sorted(rows_of_spark(views.streaming_mall_daily_sales(spark, root)), key=repr)
    assert resumed == sorted(rows_of_spark(views.streaming_mall_daily_sales(spark, _copy_all(spark, root, purchase))), key=repr)
