"""Alerts for sales that earned no points in time, each reported once.

Two streams keep the first arrival of every sale and of every sale's points. A sale can be judged once both
tables have moved past its deadline; each run reports the sales that have become due since the last
one, under the time up to which it judged. A run that is repeated after a stop writes the same alerts
to the same place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ..operators.sales import AMT, TX, exclude_frozen, positive
from ..sources import LoyaltyTables
from ..sources.report_store import read_if_exists
from .incremental import COMPACT_EVERY, Partials, read_partials, run_incremental, source_stream, state_dir

ALERT = f"sales_id bigint, shop_id bigint, member_id bigint, {TX} timestamp_ntz, {AMT} decimal(18,2)"
SALES_PARTIAL = Partials(f"sales_id bigint, member_id bigint, sale struct<created_datetime: timestamp_ntz, shop_id: bigint, {TX}: timestamp_ntz, {AMT}: decimal(18,2)>, "
                         "latest timestamp_ntz", ("sales_id", "member_id"), (), mins=("sale",), maxs=("latest",))
CREDITS_PARTIAL = Partials("sales_id bigint, credited timestamp_ntz, latest timestamp_ntz", ("sales_id",), (), mins=("credited",), maxs=("latest",))

#: How long after a sale its points may come.
WAIT = dt.timedelta(days=3)


def uncredited_sales_alerts(spark: SparkSession, tables_dir: str, wait: dt.timedelta = WAIT, files_per_batch: int | None = None,
                            compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Take up newly arrived sales and points, report sales without points that have become due, and return all alerts.

    A sale counts with a positive invoice, a time and a member who isn't frozen; the version that arrived
    first stands for it. Points of any kind credit it, if created at most ``wait`` after the sale.
    """
    state = state_dir(spark, "uncredited_sales", tables_dir, "purchase")
    credit_state = state_dir(spark, "sales_credits", tables_dir, "point_issue")
    first_version = F.min(F.when((F.col("invoice_original_amount") > 0) & F.col(TX).isNotNull() & F.col("member_id").isNotNull(),
                                 F.struct("created_datetime", "shop_id", TX, AMT)))
    run_incremental(source_stream(spark, tables_dir, "purchase", files_per_batch),
                    lambda batch, _: batch.groupBy("sales_id", "member_id").agg(first_version.alias("sale"), F.max("created_datetime").alias("latest")),
                    state, SALES_PARTIAL, compact_every=compact_every)
    run_incremental(source_stream(spark, tables_dir, "point_issue", files_per_batch),
                    lambda batch, _: batch.groupBy("sales_id").agg(F.min("created_datetime").alias("credited"), F.max("created_datetime").alias("latest")),
                    credit_state, CREDITS_PARTIAL, compact_every=compact_every)
    sales, credits = read_partials(spark, state, SALES_PARTIAL), read_partials(spark, credit_state, CREDITS_PARTIAL)
    reached = [part.agg(F.max("latest")).first()[0] for part in (sales, credits)]
    if None in reached:
        return spark.createDataFrame([], ALERT)

    members = LoyaltyTables.from_folder(spark, tables_dir).members
    standing = (exclude_frozen(SALES_PARTIAL.fold(sales).where("sale is not null"), members)
                .groupBy("sales_id").agg(F.min(F.struct("sale", "member_id")).alias("first")).select("sales_id", "first.sale.*", "first.member_id"))
    deadline = F.col(TX) + F.lit(wait)
    due = standing.where(deadline < F.lit(min(reached).isoformat()).cast("timestamp_ntz"))
    late = due.join(credits.groupBy("sales_id").agg(F.min("credited").alias("credited")), "sales_id", "left").where(F.col("credited").isNull() | (F.col("credited") > deadline))
    upto = (min(reached) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    reported = read_if_exists(spark, f"{state}/alerts", f"{ALERT}, upto bigint")
    if reported is not None:
        late = late.join(reported.where(F.col("upto") < upto).select("sales_id"), "sales_id", "left_anti")
    columns = DataType.fromDDL(ALERT).names
    late.select(columns).write.mode("overwrite").parquet(f"{state}/alerts/upto={upto}")
    return read_if_exists(spark, f"{state}/alerts", f"{ALERT}, upto bigint").select(columns)
