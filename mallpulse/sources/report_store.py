"""Writing reports and source snapshots as dated datasets.

Reports are stored as ``<base>/<report>/run_date=<date>/`` (Parquet by default). Writing a
report for a run date replaces everything stored for that report and date -- also after an
earlier write that stopped part-way, and also when the new report is empty -- and leaves other
dates alone. An empty report is stored with its full column list.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from .schemas import SCHEMAS, SchemaError
from .tables import LoyaltyTables, type_violations


# How a NULL value is spelled in CSV reports.
CSV_NULL = "\\N"


def report_path(base: str, report: str, run_date: dt.date) -> str:
    return f"{base.rstrip('/')}/{report}/run_date={run_date.isoformat()}"


def write_report(df: DataFrame, base: str, report: str, run_date: dt.date, fmt: str = "parquet") -> str:
    """Store one report under its name and run date, replacing that date's earlier output."""
    path = report_path(base, report, run_date)
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        # NULL gets its own marker so that empty text reads back as empty text.
        # Leading and trailing blanks are data (names are stored as delivered).
        writer = (writer.option("header", "true").option("encoding", "UTF-8").option("nullValue", CSV_NULL)
                  .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    writer.save(path)
    return path


def read_report(spark: SparkSession, base: str, report: str, run_date: dt.date,
                fmt: str = "parquet", schema=None) -> DataFrame:
    """Read back a stored report; CSV needs the report's ``schema`` to restore its types."""
    path = report_path(base, report, run_date)
    if fmt == "csv":
        return (spark.read.schema(schema).option("header", "true").option("encoding", "UTF-8")
                .option("nullValue", CSV_NULL).option("ignoreLeadingWhiteSpace", "false")
                .option("ignoreTrailingWhiteSpace", "false").csv(path))
    return spark.read.format(fmt).load(path)


# Spreadsheet programs take a text file for UTF-8 if it starts with this mark.
SPREADSHEET_MARK = "\ufeff"

# Quotes are doubled, as spreadsheet programs write them, and backslashes are plain text.
SPREADSHEET_CSV = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "nullValue": "\uffff",
                   "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n"}


def write_spreadsheet_csv(df: DataFrame, base: str, report: str, run_date: dt.date, order: str) -> DataFrame:
    """Store a report as one CSV file that spreadsheet programs open, and return it read back.

    For reports of a size that people read: a single task writes the file, sorted by ``order``. The
    file has its header line even without rows.
    """
    path = report_path(base, report, run_date)
    marked = df.repartition(1).sortWithinPartitions(order).withColumnRenamed(df.columns[0], SPREADSHEET_MARK + df.columns[0])
    marked.write.mode("overwrite").options(**SPREADSHEET_CSV).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**SPREADSHEET_CSV).option("multiLine", "true").csv(path)


def write_reports(spark: SparkSession, reports: Mapping[str, DataFrame], base: str, run_date: dt.date,
                  fmt: str = "parquet") -> DataFrame:
    """Store each named report; returns ``(report, rows_written)`` counted from what was stored."""
    written = []
    for name, df in reports.items():
        write_report(df, base, name, run_date, fmt)
        stored = read_report(spark, base, name, run_date, fmt, schema=df.schema)
        written.append((name, stored.count()))
    return spark.createDataFrame(written, "report string, rows_written bigint")


def check_source_types(tables: LoyaltyTables, names: list[str]) -> None:
    """Fail if a table lacks a declared column or holds values its declared type cannot take."""
    problems = []
    for name in names:
        raw = tables.raw(name)
        present = {c.lower(): c for c in raw.columns}
        missing = [f.name for f in SCHEMAS[name].fields if f.name.lower() not in present]
        if missing:
            problems.append(f"{name}: missing {', '.join(missing)}")
            continue
        mismatched = [f.name for f in SCHEMAS[name].fields
                      if raw.schema[present[f.name.lower()]].dataType != f.dataType]
        if not mismatched:
            continue
        renamed = raw.select(*[F.col(present[f.name.lower()]).alias(f.name) for f in SCHEMAS[name].fields])
        bad = type_violations(renamed, name).first().asDict()
        wrong = [c for c, n in bad.items() if n]
        if wrong:
            problems.append(f"{name}: values not of the declared type in {', '.join(wrong)}")
    if problems:
        raise SchemaError("; ".join(problems))


def snapshot_tables(spark: SparkSession, tables: LoyaltyTables, names: list[str], base: str,
                    snapshot_date: dt.date) -> DataFrame:
    """Check every table, then store each under ``<base>/snapshot_date=<date>/<table>``.

    Nothing is written unless every table passes. The table ``complete`` is emptied
    first and filled last; while it is empty, the snapshot is unfinished and may mix two runs. Returns
    ``(table_name, row_count)`` counted from the stored copies.
    """
    check_source_types(tables, names)
    root = f"{base.rstrip('/')}/snapshot_date={snapshot_date.isoformat()}"
    counts, complete = [], f"{root}/complete"
    spark.createDataFrame([], "table_name string, row_count bigint").write.mode("overwrite").parquet(complete)
    for name in names:
        path = f"{root}/{name}"
        tables.table(name).write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    result = spark.createDataFrame(counts, "table_name string, row_count bigint")
    result.write.mode("overwrite").parquet(complete)
    return result


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None if there is no such path.

    Any other failure is raised, so that unreadable data is never taken for missing data.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
