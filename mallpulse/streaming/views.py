"""Streaming views of the reports' figures.

Each function runs (or resumes) its stream over the source table in ``tables_dir`` until the
files present are consumed, then returns the current figures. Partials are kept at the grain
needed for exact distinct counts (group and member), so late rows simply land in their own
day and every later total picks them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ..config import DEFAULT_SETTINGS, ReportSettings
from ..functions import parse_signup_time
from ..operators.dimensions import shop_directory
from ..operators.sales import exclude_frozen
from ..plans.publish import HISTORY_SCHEMA
from ..sources import PURCHASE_COLUMNS, LoyaltyTables
from ..sources.report_store import read_if_exists
from .incremental import COMPACT_EVERY, Partials, read_partials, run_incremental, source_stream, state_dir

SIGNUP_PARTIAL = Partials("member_source string, signup_date date, n bigint",
                          ("member_source", "signup_date"), ("n",))
MALL_DAY_PARTIAL = Partials("shop_id bigint, sale_date date, member_id bigint, n bigint, amt decimal(38,2)",
                            ("shop_id", "sale_date", "member_id"), ("n", "amt"))
POINT_PARTIAL = Partials("issue_date date, issue_type string, member_id bigint, n bigint, points bigint",
                         ("issue_date", "issue_type", "member_id"), ("n", "points"))
SHOP_PARTIAL = Partials("shop_id bigint, member_id bigint, n bigint, amt decimal(38,2)",
                        ("shop_id", "member_id"), ("n", "amt"))


# Rows that agree on these are copies of one delivery.
COPY_OF = ("sales_id", "created_datetime")

BATCH_HISTORY_SCHEMA = StructType([*HISTORY_SCHEMA.fields]).add("batch_id", LongType())


def streaming_daily_signups(spark: SparkSession, tables_dir: str, settings: ReportSettings = DEFAULT_SETTINGS,
                            files_per_batch: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Per reported channel and sign-up day: new members and members so far."""
    state = state_dir(spark, "daily_signups", tables_dir, "loyalty_member")
    codes = list(settings.channel_codes)

    def partial(batch: DataFrame, _batch_id: int) -> DataFrame:
        timed = batch.withColumn("t", parse_signup_time("created_datetime")).where(
            F.col("t").isNotNull() & F.col("member_source").isin(codes))
        return timed.groupBy("member_source", F.to_date("t").alias("signup_date")).agg(
            F.count(F.lit(1)).alias("n"))

    run_incremental(source_stream(spark, tables_dir, "loyalty_member", files_per_batch), partial, state,
                    SIGNUP_PARTIAL, compact_every=compact_every)
    daily = (read_partials(spark, state, SIGNUP_PARTIAL)
             .groupBy("member_source", "signup_date").agg(F.sum("n").alias("new_members")))
    w = Window.partitionBy("member_source").orderBy("signup_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select("member_source", "signup_date",
                        F.col("new_members").cast("bigint").alias("new_members"),
                        F.sum("new_members").over(w).cast("bigint").alias("cum_members"))


def streaming_mall_daily_sales(spark: SparkSession, tables_dir: str,
                               settings: ReportSettings = DEFAULT_SETTINGS,
                               files_per_batch: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Per mall name and sale day: buyers, spend and transactions of counted sales."""
    state = state_dir(spark, "mall_daily_sales", tables_dir, "purchase")

    def partial(batch: DataFrame, _batch_id: int) -> DataFrame:
        rows = batch.where((F.col("invoice_original_amount") > 0) & F.col("transaction_datetime").isNotNull())
        return rows.groupBy("shop_id", F.to_date("transaction_datetime").alias("sale_date"), "member_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("sales_settlement_amount").alias("amt"))

    run_incremental(source_stream(spark, tables_dir, "purchase", files_per_batch), partial, state,
                    MALL_DAY_PARTIAL, compact_every=compact_every)
    tables = LoyaltyTables.from_folder(spark, tables_dir)
    shops = tables.bounded(shop_directory(tables.dimension("shop"), tables.dimension("mall"),
                                          settings.non_shop_ids), "shop", "mall")
    parts = exclude_frozen(read_partials(spark, state, MALL_DAY_PARTIAL), tables.members)
    per_buyer = (parts.join(shops, "shop_id", "inner")
                 .groupBy("mall_name", "sale_date", "member_id")
                 .agg(F.sum("n").alias("n"), F.sum("amt").alias("amt")))
    return per_buyer.groupBy("mall_name", "sale_date").agg(
        F.count("member_id").cast("bigint").alias("n_uniq_member"),
        F.sum("amt").cast("decimal(28,2)").alias("total_purchase"),
        F.sum("n").cast("bigint").alias("n_transaction"))


def streaming_point_totals(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None,
                           compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Per credit day and issue type: point rows, points and distinct members."""
    state = state_dir(spark, "point_totals", tables_dir, "point_issue")

    def partial(batch: DataFrame, _batch_id: int) -> DataFrame:
        return batch.groupBy(F.to_date("created_datetime").alias("issue_date"), "issue_type", "member_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("point").alias("points"))

    run_incremental(source_stream(spark, tables_dir, "point_issue", files_per_batch), partial, state,
                    POINT_PARTIAL, compact_every=compact_every)
    per_member = (read_partials(spark, state, POINT_PARTIAL)
                  .groupBy("issue_date", "issue_type", "member_id")
                  .agg(F.sum("n").alias("n"), F.sum("points").alias("points")))
    return per_member.groupBy("issue_date", "issue_type").agg(
        F.sum("n").cast("bigint").alias("point_rows"),
        F.sum("points").cast("bigint").alias("points"),
        F.count("member_id").cast("bigint").alias("members"))


def _new_distinct_rows(spark: SparkSession, batch: DataFrame, batch_id: int, history: str) -> DataFrame:
    """Distinct rows of ``batch`` not already stored in ``history`` by an earlier batch.

    The history holds one folder per batch, ``batch_id=<n>/created_month=<month>/``. Copies of a
    row share ``created_datetime``, so only the folders of the batch's months are read;
    a batch run again ignores its own earlier, possibly partial, folder.
    """
    rows = (batch.select(*PURCHASE_COLUMNS).dropDuplicates(list(COPY_OF))
            .withColumn("created_month", F.trunc("created_datetime", "month")))
    stored = read_if_exists(spark, history, BATCH_HISTORY_SCHEMA)
    if stored is None:
        return rows
    months = [row[0] for row in rows.select("created_month").distinct().collect()]
    earlier = stored.where((F.col("batch_id") < batch_id) & F.col("created_month").isin(months))
    return rows.join(earlier.select(*COPY_OF), list(COPY_OF), "left_anti").select(*PURCHASE_COLUMNS, "created_month")


def streaming_purchase_dedup(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Append arriving sales rows to a history table, dropping rows already stored."""
    state = state_dir(spark, "purchase_dedup", tables_dir, "purchase")
    history = f"{state}/history"

    def append(batch: DataFrame, batch_id: int) -> None:
        new = _new_distinct_rows(spark, batch, batch_id, history)
        new.write.mode("overwrite").partitionBy("created_month").parquet(f"{history}/batch_id={batch_id}")

    stream = source_stream(spark, tables_dir, "purchase", files_per_batch)
    query = (stream.writeStream.foreachBatch(append)
             .option("checkpointLocation", f"{state}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    stored = read_if_exists(spark, history, BATCH_HISTORY_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], LoyaltyTables.from_folder(spark, tables_dir).purchase.schema)
    return stored.select(*PURCHASE_COLUMNS)


def streaming_shop_running_kpis(spark: SparkSession, tables_dir: str,
                                files_per_batch: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Per shop: all-time buyers, spend and transactions over distinct counted sales rows."""
    state = state_dir(spark, "shop_running_kpis", tables_dir, "purchase")
    history = f"{state}/history"

    def partial(batch: DataFrame, batch_id: int) -> DataFrame:
        positive = batch.where(F.col("invoice_original_amount") > 0)
        new = _new_distinct_rows(spark, positive, batch_id, history)
        new.write.mode("overwrite").partitionBy("created_month").parquet(f"{history}/batch_id={batch_id}")
        stored = spark.read.schema(HISTORY_SCHEMA).parquet(f"{history}/batch_id={batch_id}")
        return stored.groupBy("shop_id", "member_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("sales_settlement_amount").alias("amt"))

    run_incremental(source_stream(spark, tables_dir, "purchase", files_per_batch), partial, state,
                    SHOP_PARTIAL, compact_every=compact_every)
    tables = LoyaltyTables.from_folder(spark, tables_dir)
    parts = exclude_frozen(read_partials(spark, state, SHOP_PARTIAL), tables.members)
    per_buyer = parts.groupBy("shop_id", "member_id").agg(F.sum("n").alias("n"), F.sum("amt").alias("amt"))
    return per_buyer.groupBy("shop_id").agg(
        F.count("member_id").cast("bigint").alias("buyers"),
        F.sum("amt").cast("decimal(28,2)").alias("amount"),
        F.sum("n").cast("bigint").alias("transactions"))
