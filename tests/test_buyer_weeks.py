"""The store of buyers' weeks answers like the sales themselves, whatever order they arrive in."""

import datetime as dt
import os

from pyspark.sql import functions as F

from mallpulse import jobs
from mallpulse.streaming.buyer_weeks import buyer_week_store, distinct_buyers

from .compare import duck, rows_of_spark
from .test_first_purchases import _folder


def test_late_and_repeated_sales(spark, sf0001):
    sales = spark.read.parquet(os.path.join(sf0001, "purchase.parquet"))
    members = spark.read.parquet(os.path.join(sf0001, "loyalty_member.parquet"))
    part = F.pmod(F.hash("sales_id"), F.lit(3))
    root = _folder(spark, sf0001, sales.where(part == 0), members)
    buyer_week_store(spark, root, compact_every=2)
    for arriving in (1, 0, 2):
        sales.where(part == arriving).write.mode("append").parquet(os.path.join(root, "purchase"))
        buyer_week_store(spark, root, compact_every=2)
    changed = members.withColumn("status", F.when(F.col("member_id") % 7 == 0, 1).otherwise(0).cast("int"))
    changed.write.mode("overwrite").parquet(os.path.join(root, "loyalty_member"))
    assert sorted(rows_of_spark(jobs.buyer_bitmaps(spark, root))) == sorted(rows_of_spark(jobs.buyer_bitmaps(spark, _folder(spark, sf0001, sales, changed))))


def test_any_shops_and_weeks(spark, sf0001):
    store, sales = buyer_week_store(spark, sf0001), duck(sf0001)
    for shops, first, last in (([27], "2015-12-07", "2015-12-13"), ([27, 144, 300, 49], "2015-03-04", "2016-05-05"), (range(1, 400), "2014-12-29", "2016-12-31"), ([-1], "2015-01-01", "2015-02-01")):
        expected = sales.execute(f"""SELECT count(DISTINCT member_id) FROM purchase WHERE invoice_original_amount > 0 AND shop_id IN ({','.join(map(str, shops))})
            AND date_trunc('week', transaction_datetime) BETWEEN date_trunc('week', DATE '{first}') AND date_trunc('week', DATE '{last}')""").fetchone()[0]
        assert distinct_buyers(store, list(shops), dt.date.fromisoformat(first), dt.date.fromisoformat(last)) == expected
