"""The maintained first purchases agree with a fresh computation after any series of updates."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from mallpulse import jobs
from mallpulse.streaming.first_purchases import buyers_so_far, first_purchase_store

from .compare import rows_of_spark

END = dt.date(2015, 12, 14)


def _folder(spark, source, sales, members):
    root = tempfile.mkdtemp(prefix="first-")
    for name in ("mall", "shop", "shop_category", "contract", "contract_shop_mapping"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), root)
    members.write.parquet(os.path.join(root, "loyalty_member"))
    sales.write.parquet(os.path.join(root, "purchase"))
    return root


def test_late_rows_repeats_and_changed_freezes(spark, sf0001):
    sales = spark.read.parquet(os.path.join(sf0001, "purchase.parquet"))
    members = spark.read.parquet(os.path.join(sf0001, "loyalty_member.parquet"))
    part = F.pmod(F.hash("sales_id"), F.lit(3))
    root = _folder(spark, sf0001, sales.where(part == 0), members)
    before = first_purchase_store(spark, root, compact_every=2).count()
    for arriving in (sales.where(part == 1), sales.where(part == 0), sales.where(part == 2)):
        arriving.write.mode("append").parquet(os.path.join(root, "purchase"))
        first_purchase_store(spark, root, compact_every=2)
    # Some members are frozen and others freed after their sales were stored.
    changed = members.withColumn("status", F.when(F.col("member_id") % 7 == 0, 1).otherwise(0).cast("int"))
    changed.write.mode("overwrite").parquet(os.path.join(root, "loyalty_member"))

    store = first_purchase_store(spark, root, compact_every=2)
    kept = sorted(rows_of_spark(store))
    assert len(kept) > before
    assert kept == sorted(rows_of_spark(first_purchase_store(spark, _folder(spark, sf0001, sales, changed))))
    assert kept == sorted(rows_of_spark(first_purchase_store(spark, root, compact_every=2)))  # nothing new

    direct = {r.mall_name: r.cum_unique_purchaser for r in jobs.cumulative_purchasers(spark, root, END).collect()}
    counts = {r.mall_name: r.cum_unique_purchaser for r in buyers_so_far(store, spark.read.parquet(os.path.join(root, "mall.parquet")), END).collect()}
    assert counts == {name: n for name, n in direct.items() if n}
