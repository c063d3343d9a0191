"""Reading the loyalty source tables.

:class:`LoyaltyTables` gives every report the same view of the source tables: each table is
read once per run, checked against its declared schema, and cast to the declared types. The
tables can come from a folder of Parquet datasets, from catalog tables, from a JDBC database,
or from DataFrames the caller already holds.

Dimension tables are broadcast only after their row count has been checked against a limit;
a larger table is joined by shuffle instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import DIMENSIONS, SCHEMAS, SchemaError

# Largest dimension that is sent whole to every task: rows, and uncompressed bytes where the
# storage records them.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
DEFAULT_BROADCAST_MAX_BYTES = 256 * 1024 * 1024

# Compressed Parquet is taken to grow at most this much in memory where footers cannot be read.
EXPANSION = 8

# Sizes already established in this process, keyed by the files a table is read from and their total size.
_SIZES: dict[tuple, tuple[int, int]] = {}


def _footer_size(files: list[str]) -> tuple[int, int] | None:
    """Rows and uncompressed bytes recorded in local Parquet footers; None if a file is elsewhere."""
    try:
        import pyarrow.parquet as pq
    except ImportError:
        return None
    rows = size = 0
    for f in files:
        if not f.startswith("file:"):
            return None
        local = "/" + f[len("file:"):].lstrip("/")
        try:
            meta = pq.ParquetFile(local).metadata
        except (OSError, ValueError):
            return None
        rows += meta.num_rows
        size += sum(meta.row_group(i).total_byte_size for i in range(meta.num_row_groups))
    return rows, size


def planned_bytes(df: DataFrame) -> int:
    """Bytes that Spark's planner expects of ``df``: for files, their total size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def stored_size(df: DataFrame, max_rows: int, max_bytes: int) -> tuple[int, int]:
    """Rows (counted at most to ``max_rows + 1``) and uncompressed bytes of a table.

    A table whose files alone exceed ``max_bytes`` is not looked into. Local Parquet footers
    answer without a Spark job; elsewhere the bytes are estimated from the files' size and Spark
    counts the rows. Results are remembered as long as the files keep their names and size.
    """
    planned = planned_bytes(df)
    if planned > max_bytes:
        return max_rows + 1, planned
    files = tuple(sorted(df.inputFiles()))
    key = (planned, *files)
    if files and key in _SIZES:
        return _SIZES[key]
    found = _footer_size(list(files)) if files else None
    result = found or (df.limit(max_rows + 1).count(), planned * EXPANSION if files else planned)
    if files:
        _SIZES[key] = result
    return result


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check that ``df`` has every declared column of ``name`` and cast them to their types.

    Only the declared columns are kept, in declared order. A cast of a column that already has
    its declared type is removed by the optimizer, so filters still reach the scan.
    """
    schema = SCHEMAS[name]
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise SchemaError(f"table {name} lacks required column(s): {', '.join(missing)}")
    cols: list[Column] = []
    for field in schema.fields:
        source = present[field.name.lower()]
        if df.schema[source].dataType == field.dataType:
            cols.append(F.col(source).alias(field.name))
        else:
            cols.append(F.col(source).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def type_violations(df: DataFrame, name: str) -> DataFrame:
    """One row of counts: per declared column, values that would not survive the declared cast."""
    schema = SCHEMAS[name]
    checks = []
    for field in schema.fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType == field.dataType:
            checks.append(F.lit(0).cast("bigint").alias(field.name))
        else:
            bad = col.isNotNull() & col.try_cast(field.dataType).isNull()
            checks.append(F.count(F.when(bad, 1)).alias(field.name))
    return df.agg(*checks)


def file_status(spark: SparkSession, path: str):
    """What the file system that Spark uses for ``path`` says about it; None if nothing is there."""
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return system.getFileStatus(target) if system.exists(target) else None


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """``<folder>/<name>.parquet`` if it exists, else ``<folder>/<name>``, on any storage.

    Local paths are given in full, starting with ``file:``.
    """
    path = f"{folder.rstrip('/')}/{name}"
    found = file_status(spark, f"{path}.parquet")
    return found.getPath().toString() if found is not None else path


def local_columns(path: str) -> set[str]:
    """Column names, in lower case, in the footer of one local Parquet file; none if storage is elsewhere."""
    if not path.startswith("file:"):
        return set()
    import pyarrow.parquet as pq

    local = Path("/" + path.removeprefix("file:").lstrip("/"))
    file = local if local.is_file() else next(local.glob("*.parquet"), None)
    return {name.lower() for name in pq.read_schema(file).names} if file else set()


class LoyaltyTables:
    """The source tables of one reporting run."""

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame],
                 broadcast_max_rows: int | None = None, location: str | None = None):
        self.spark = spark
        self._loader = loader
        self._cache: dict[str, DataFrame] = {}
        self._raw: dict[str, DataFrame] = {}
        self._small: dict[str, bool] = {}
        self.location = location
        if broadcast_max_rows is None:
            broadcast_max_rows = int(spark.conf.get("spark.mallpulse.broadcast.maxRows",
                                                    str(DEFAULT_BROADCAST_MAX_ROWS)))
        self.broadcast_max_rows = broadcast_max_rows
        self.broadcast_max_bytes = int(spark.conf.get("spark.mallpulse.broadcast.maxBytes",
                                                      str(DEFAULT_BROADCAST_MAX_BYTES)))

    # -- constructors -------------------------------------------------------------------
    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, strict: bool = False, **kw) -> "LoyaltyTables":
        """Tables stored as Parquet datasets ``<folder>/<name>.parquet`` (file or folder).

        By default the files are read with the declared schemas, after a look at the stored columns.
        ``strict`` reads the stored schemas instead, so a missing column or a column of another
        type is found and reported (or cast) before any work starts.
        """
        def load(name: str) -> DataFrame:
            path = table_path(spark, folder, name)
            if strict:
                return spark.read.parquet(path)
            # A declared column missing from the files would silently read as NULL. A footer tells in no
            # time; Spark, which also knows columns that stand in folder names, is asked only if it doesn't.
            declared = [f.name for f in SCHEMAS[name].fields]
            if not local_columns(path).issuperset(c.lower() for c in declared):
                present = {c.lower() for c in spark.read.parquet(path).columns}
                if missing := [c for c in declared if c.lower() not in present]:
                    raise SchemaError(f"table {name} lacks required column(s): {', '.join(missing)}")
            return spark.read.schema(SCHEMAS[name]).parquet(path)

        return cls(spark, load, location=folder, **kw)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None, **kw) -> "LoyaltyTables":
        prefix = f"{database}." if database else ""
        return cls(spark, lambda name: spark.table(prefix + name), **kw)

    @classmethod
    def from_jdbc(cls, spark: SparkSession, url: str, properties: Mapping[str, str],
                  partitioning: Mapping[str, tuple[str, int, int, int]] | None = None,
                  table_names: Mapping[str, str] | None = None, **kw) -> "LoyaltyTables":
        """Tables read from a database over JDBC.

        ``partitioning`` maps a table to ``(column, lower, upper, partitions)`` so large tables
        are read by many tasks in parallel; other tables are read by one task. Filters on the
        reports' time columns are pushed into the database's WHERE clause by Spark.
        ``table_names`` maps a source table to its name in the database (``purchase`` to
        ``sales``, for instance).
        """
        parts = dict(partitioning or {})
        names = dict(table_names or {})

        def load(name: str) -> DataFrame:
            dbtable = names.get(name, name)
            if name in parts:
                column, lower, upper, n = parts[name]
                return spark.read.jdbc(url, dbtable, column=column, lowerBound=lower,
                                       upperBound=upper, numPartitions=n, properties=dict(properties))
            return spark.read.jdbc(url, dbtable, properties=dict(properties))

        return cls(spark, load, **kw)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame], **kw) -> "LoyaltyTables":
        frames = dict(frames)

        def load(name: str) -> DataFrame:
            if name not in frames:
                raise SchemaError(f"table {name} was not given")
            return frames[name]

        return cls(spark, load, **kw)

    # -- access -------------------------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        """The table as stored, without the schema check."""
        if name not in self._raw:
            self._raw[name] = self._loader(name)
        return self._raw[name]

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = conform(self.raw(name), name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def is_small(self, name: str) -> bool:
        """Whether a table is within the broadcast limits of rows and bytes (checked once)."""
        if name not in self._small:
            rows, size = stored_size(self.raw(name), self.broadcast_max_rows, self.broadcast_max_bytes)
            self._small[name] = rows <= self.broadcast_max_rows and size <= self.broadcast_max_bytes
        return self._small[name]

    def bounded(self, df: DataFrame, *by: str) -> DataFrame:
        """Mark ``df`` for broadcast if every table bounding its size is small.

        ``df`` must have at most as many rows as the largest of the tables named in ``by``
        (a filter or projection of them, or a join along their unique keys).
        """
        if by and all(self.is_small(name) for name in by):
            return F.broadcast(df)
        return df

    @property
    def members(self) -> DataFrame:
        """The member table, broadcast to the sales tasks when its stored size is small.

        Reports only join the frozen ids derived from it, which are no more than its rows.
        """
        return self.bounded(self.table("loyalty_member"), "loyalty_member")

    def dimension(self, name: str) -> DataFrame:
        if name not in DIMENSIONS:
            raise ValueError(f"{name} is not a dimension table")
        return self.bounded(self.table(name), name)
