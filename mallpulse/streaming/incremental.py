"""Keeping report figures current as source rows arrive.

Each streaming job reads a source table as a file stream and, for every micro-batch, writes a
small partial aggregate of that batch under ``<state>/partials/batch_id=<n>``. A batch that is
run again after a failure overwrites its own folder, and the stream's checkpoint records which
files each batch consumed, so a restart neither loses nor double-counts rows. The current
figures are an aggregation over the partials, which are already reduced to one row per group
and batch; freezes and shop or site names are applied there, as they stand when read.

Every ``compact_every`` batches the partials are folded into one table,
``<state>/compacted/upto=<n>``: the previous fold plus the batches since, one row per group. A
read takes the newest fold and only the batches after it, so reading stays proportional to
the number of groups rather than the number of batches. Folds are rewritten whole by the batch
that makes them, so a re-run batch rewrites its fold too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ..session import output_dir
from ..sources import SCHEMAS
from ..sources.report_store import read_if_exists
from ..sources.tables import file_status, table_path

BatchFn = Callable[[DataFrame, int], DataFrame]

# Version of the partials' layout; a new layout starts a new checkpoint instead of reading old state.
STATE_LAYOUT = 4

# Batches between two folds of the partials.
COMPACT_EVERY = 50


@dataclass(frozen=True)
class Partials:
    """The layout of a job's partials: a DDL schema, its group columns, and the columns of which
    groups keep the sum, the least value, all bits that any row has, or the greatest value."""

    schema: str
    keys: Sequence[str]
    sums: Sequence[str]
    mins: Sequence[str] = ()
    bits: Sequence[str] = ()
    maxs: Sequence[str] = ()

    def conform(self, df: DataFrame) -> DataFrame:
        """The layout's columns, in order, with the layout's types."""
        return df.select(*[F.col(c).cast(t).alias(c) for c, t in self.types().items()])

    def fold(self, df: DataFrame) -> DataFrame:
        """One row per group with what it keeps of each column."""
        folds = ((F.sum, self.sums), (F.min, self.mins), (F.bit_or, self.bits), (F.max, self.maxs))
        kept = [how(c).alias(c) for how, columns in folds for c in columns]
        return self.conform(df.groupBy(*self.keys).agg(*kept))

    def types(self) -> dict[str, str]:
        return {field.name: field.dataType.simpleString() for field in DataType.fromDDL(self.schema)}


def source_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The table ``name`` of ``tables_dir`` read as a stream of arriving Parquet files.

    A table stored as a folder is watched as that folder; a table stored as the single file
    ``<name>.parquet`` is watched through a file-name filter on its folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(spark, tables_dir, name)
    status = file_status(spark, path)
    if status is not None and status.isFile():
        folder, _, file = path.rpartition("/")
        return reader.option("pathGlobFilter", file).parquet(folder)
    return reader.parquet(path)


def state_dir(spark: SparkSession, job: str, tables_dir: str, table: str) -> str:
    """Folder for one job's checkpoint and partials, unique per job and source location.

    A stream reads each file once. A table whose files have been replaced, as when it was written anew,
    therefore starts fresh state; files that were only added do not.
    """
    source, path = tables_dir, table_path(spark, tables_dir, table)
    status = file_status(spark, path)
    if status is not None and status.isFile():
        source = f"{source}|{status.getLen()}|{status.getModificationTime()}"
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    state = output_dir(spark, f"streams/v{STATE_LAYOUT}/{job}/{key}")
    if status is None or status.isFile():
        return state
    present = set(spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles())
    seen = read_if_exists(spark, f"{state}/files", "file string, version int")
    version = (seen and seen.agg(F.max("version")).first()[0]) or 0
    before = {row["file"] for row in seen.where(F.col("version") == version).collect()} if seen else set()
    version += not before <= present
    if present != before:  # also noted for a run that then fails: at worst, its state starts anew without need
        spark.createDataFrame([(file,) for file in sorted(present)], "file string").write.mode("overwrite").parquet(f"{state}/files/version={version}")
    return f"{state}/state-{version}"


def run_incremental(stream: DataFrame, to_partial: BatchFn, state: str, layout: Partials,
                    once: bool = True, query_name: str | None = None,
                    compact_every: int = COMPACT_EVERY):
    """Run ``stream`` with ``to_partial`` applied to each micro-batch.

    ``once`` processes everything available now and stops; otherwise the query keeps running
    and is returned.
    """
    spark = stream.sparkSession
    partials = f"{state}/partials"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        layout.conform(to_partial(batch, batch_id)).write.mode("overwrite").parquet(
            f"{partials}/batch_id={batch_id}")
        if compact_every > 0 and batch_id % compact_every == compact_every - 1:
            _fold(spark, state, layout, batch_id)

    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", f"{state}/checkpoint"))
    if query_name:
        writer = writer.queryName(query_name)
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def _fold(spark: SparkSession, state: str, layout: Partials, upto: int) -> None:
    """Write ``compacted/upto=<upto>``: the newest earlier fold plus the batches after it."""
    previous, base = _newest_fold(spark, state, layout, before=upto)
    parts = read_if_exists(spark, f"{state}/partials", f"{layout.schema}, batch_id bigint")
    recent = parts.where((F.col("batch_id") > previous) & (F.col("batch_id") <= upto)).drop("batch_id")
    merged = recent if base is None else base.unionByName(recent)
    layout.fold(merged).write.mode("overwrite").parquet(f"{state}/compacted/upto={upto}")


def _newest_fold(spark: SparkSession, state: str, layout: Partials, before: int | None = None) -> tuple[int, DataFrame | None]:
    """The last batch of the newest fold (older than ``before``) and the fold; -1 and None without one."""
    folds = read_if_exists(spark, f"{state}/compacted", f"{layout.schema}, upto bigint")
    if folds is None:
        return -1, None
    if before is not None:
        folds = folds.where(F.col("upto") < before)
    newest = folds.agg(F.max("upto")).first()[0]
    if newest is None:
        return -1, None
    return newest, spark.read.schema(layout.schema).parquet(f"{state}/compacted/upto={newest}")


def read_partials(spark: SparkSession, state: str, layout: Partials) -> DataFrame:
    """Everything the stream has written: the newest fold plus the batches after it.

    An empty DataFrame of the layout's schema before the first batch.
    """
    parts = read_if_exists(spark, f"{state}/partials", f"{layout.schema}, batch_id bigint")
    if parts is None:
        return spark.createDataFrame([], layout.schema)
    newest, fold = _newest_fold(spark, state, layout)
    recent = parts.where(F.col("batch_id") > newest).drop("batch_id")
    return recent if fold is None else fold.unionByName(recent)
