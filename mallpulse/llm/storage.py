"""Reading the text tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mallpulse.session import output_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh folder on the storage that driver and executors share."""
    return f"{output_dir(spark, 'llm')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet on shared storage and return a reader of it.

    Later steps then read files that any executor can reach instead of recomputing ``df``,
    so a lost executor costs only its own tasks.
    """
    spark = df.sparkSession
    path = new_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Like ``stored``, with the rows dealt into files by ``key``, so that joins on it need not shuffle them.

    Spark keeps the layout of the files in its catalog. The entry is dropped once the returned
    reader knows it; the files stay.
    """
    spark, path = df.sparkSession, new_path(spark=df.sparkSession, name=name)
    table = path.rpartition("/")[2].replace("-", "_")
    df.write.option("compression", "zstd").option("path", path).format("parquet").bucketBy(buckets, key).saveAsTable(table)
    reader = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return reader
