"""The sales history laid out by shop and time."""

import datetime as dt
import os

from mallpulse import jobs
from mallpulse.sources.clustered_history import read_clustered, with_place, write_clustered
from mallpulse.sources.schemas import SCHEMAS


def test_questions_read_few_files(spark, tmp_path):
    sales = spark.read.schema(SCHEMAS["purchase"]).parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "purchase.parquet"))
    folder = str(tmp_path)
    files = write_clustered(sales, folder, rows_per_file=400)
    sizes = [row["sales"] for row in files.collect()]
    assert sum(sizes) == sales.count() and len(sizes) > 50 and max(sizes) < 5 * 400
    everything = read_clustered(spark, folder, sales.schema)
    assert everything.exceptAll(sales).isEmpty() and sales.exceptAll(everything).isEmpty()

    shops, start, end = [27, 144], dt.date(2015, 12, 7), dt.date(2015, 12, 14)
    asked = read_clustered(spark, folder, sales.schema, shops, start, end)
    expected = sales.where("shop_id in (27, 144) and transaction_datetime >= '2015-12-07' and transaction_datetime < '2015-12-14'")
    assert sorted(asked.collect(), key=str) == sorted(expected.collect(), key=str) and not expected.isEmpty()
    assert len(asked.inputFiles()) < len(sizes) / 8
    assert read_clustered(spark, folder, sales.schema, [-5]).isEmpty()


def test_ranges_are_found_once_a_row(spark):
    minute = lambda n: dt.datetime(1970, 1, 1, 0, n, 59)
    sales = spark.createDataFrame([(1, None, None), (2, 9, minute(1)), (3, 10, minute(4)), (4, 99, minute(5)), (5, 30, minute(59))],
                                  "sales_id long, shop_id long, transaction_datetime timestamp_ntz")
    placed = with_place(sales, [10, 20, 20, 30], [5])
    assert {row["sales_id"]: row["place"] for row in placed.collect()} == {1: 0, 2: 0, 3: 2, 4: 11, 5: 11}
    plan = placed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("AS shop_range#") == plan.count("AS minute_range#") == 1 and "lambda" not in plan


def test_no_sales(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMAS["purchase"])
    write_clustered(empty, str(tmp_path))
    assert read_clustered(spark, str(tmp_path), empty.schema).isEmpty()


def test_job_keeps_every_sale(spark, sf0001):
    history = jobs.clustered_sales_history(spark, sf0001)
    sales = spark.read.schema(SCHEMAS["purchase"]).parquet(os.path.join(sf0001, "purchase.parquet")).distinct()
    assert history.exceptAll(sales).isEmpty() and history.count() == sales.count()
