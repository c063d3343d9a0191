"""The JDBC source, exercised against an in-memory Derby database inside the Spark JVM."""

import os

import pytest

from mallpulse.plans.mall_sales import mall_sales_report
from mallpulse.plans.tenant import tenant_report
from mallpulse.sources import SCHEMAS, LoyaltyTables

from .compare import rows_of_spark

URL = "jdbc:derby:memory:loyalty_test;create=true"
PROPS = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver", "preferTimestampNTZ": "true"}


@pytest.fixture(scope="module")
def derby_tables(spark, sf0001):
    for name in SCHEMAS:
        df = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        df.write.jdbc(URL, name.upper(), mode="overwrite", properties=PROPS)
    return LoyaltyTables.from_jdbc(
        spark, URL, PROPS,
        partitioning={"purchase": ("sales_id", 0, 2_000_000_000, 4)},
        table_names={name: name.upper() for name in SCHEMAS})


def test_jdbc_reports_match_parquet(spark, sf0001, derby_tables):
    import datetime as dt
    parquet = LoyaltyTables.from_folder(spark, sf0001)
    end = dt.date(2015, 12, 14)
    for build in (mall_sales_report, tenant_report):
        assert sorted(rows_of_spark(build(derby_tables, end))) == sorted(rows_of_spark(build(parquet, end)))


def test_jdbc_filters_reach_the_database(spark, derby_tables):
    from pyspark.sql import functions as F
    df = derby_tables.purchase.where(F.col("invoice_original_amount") > 0)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "invoice_original_amount" in plan
