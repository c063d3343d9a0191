"""The sales history in few files, laid out so that a question about some shops and days reads few of them.

Sales are sorted along a curve that keeps both close shops and close times together, and cut into files of
about equal size. A small table next to them tells which shops and times each file holds.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sales import TX, in_range

#: Shops and times are each split into this many ranges with about as many sales.
RANGES = 256

ROWS_PER_FILE = 5_000_000

#: Minutes since 1970, read from a time's parts so that no time zone matters.
MINUTE = f"cast(datediff({TX}, date'1970-01-01') as bigint) * 1440 + hour({TX}) * 60 + minute({TX})"

FILES_SCHEMA = "file string, sales bigint, first_shop bigint, last_shop bigint, first_time timestamp_ntz, last_time timestamp_ntz"


def interleaved(a: Column, b: Column, bits: int = 8) -> Column:
    """The bits of two whole numbers taken in turns, which orders pairs along a Z-shaped curve."""
    mixed = F.lit(0)
    for bit in range(bits):
        mixed = mixed + F.shiftleft(F.getbit(a, F.lit(bit)).cast("int"), 2 * bit + 1) + F.shiftleft(F.getbit(b, F.lit(bit)).cast("int"), 2 * bit)
    return mixed


def with_place(history: DataFrame, shop_bounds: Sequence[int] | None, minute_bounds: Sequence[int] | None) -> DataFrame:
    """``history`` with each sale's ``place`` on the curve; a missing shop or time counts as the lowest.

    The two ranges are found by binary search, once a row.
    """
    values = {"shop_value": F.col("shop_id"), "minute_value": F.expr(MINUTE)}
    splits = [[-math.inf, *sorted(set(map(float, bounds or [0]))), math.inf] for bounds in (shop_bounds, minute_bounds)]
    ranged = Bucketizer(splitsArray=splits, inputCols=[*values], outputCols=["shop_range", "minute_range"]).transform(
        history.withColumns({name: F.coalesce(value.cast("double"), F.lit(-math.inf)) for name, value in values.items()}))
    return ranged.select(*history.columns, interleaved(F.col("shop_range").cast("int"), F.col("minute_range").cast("int")).alias("place"))


def write_clustered(history: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write all rows of ``history`` to new files under ``folder`` and return the table of these files.

    Readers see the new files once that table is replaced. Earlier files stay for readers that still use
    them. A shop with very many sales spreads over several files by time.
    """
    spark, target = history.sparkSession, f"{folder}/sales-{uuid.uuid4().hex}"
    steps = [n / RANGES for n in range(1, RANGES)]
    sales, *bounds = history.agg(F.count(F.lit(1)), F.percentile_approx("shop_id", steps), F.percentile_approx(F.expr(MINUTE), steps)).first()
    (with_place(history, *bounds).repartitionByRange(max(1, -(-sales // rows_per_file)), "place", TX, "sales_id")
     .sortWithinPartitions("place", "shop_id", TX).drop("place").write.option("compression", "zstd").parquet(target))
    written = spark.read.schema(history.schema).parquet(target)
    files = written.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("sales"), F.min("shop_id").alias("first_shop"), F.max("shop_id").alias("last_shop"),
        F.min(TX).alias("first_time"), F.max(TX).alias("last_time"))
    files.coalesce(1).write.mode("overwrite").parquet(f"{folder}/files")
    return spark.read.schema(FILES_SCHEMA).parquet(f"{folder}/files")


def read_clustered(spark: SparkSession, folder: str, schema, shop_ids: Sequence[int] | None = None,
                   start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Sales at the given shops in ``[start, end)``, read from the files that may hold some.

    Without any of them, all sales are returned, those without a shop or time included.
    """
    files, asked = spark.read.schema(FILES_SCHEMA).parquet(f"{folder}/files"), F.lit(True)
    if shop_ids is not None:
        files = files.where(F.exists(F.array(*map(F.lit, shop_ids)), lambda shop: shop.between(F.col("first_shop"), F.col("last_shop"))))
        asked = asked & F.col("shop_id").isin(list(shop_ids))
    if start is not None or end is not None:
        files = files.where(in_range(F.col("last_time"), start, None) & in_range(F.col("first_time"), None, end))
        asked = asked & in_range(F.col(TX), start, end)
    paths = [row["file"] for row in files.select("file").collect()]  # one row per file
    return spark.read.schema(schema).parquet(*paths).where(asked) if paths else spark.createDataFrame([], schema)
