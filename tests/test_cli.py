import datetime as dt
import os
import tempfile

import pytest

from mallpulse import jobs
from mallpulse.__main__ import main
from mallpulse.session import RECOMMENDED_CONF

CUSTOMER_VIEWS = ["member_rfm_scores", "shop_shared_buyers", "shop_points_coverage", "coupon_campaign_results", "signup_cohort_retention"]


@pytest.fixture(autouse=True)
def own_settings(spark):
    """The command line changes the session that all tests share; put its settings back."""
    before = {name: spark.conf.get(name, None) for name in RECOMMENDED_CONF}
    yield
    for name, value in before.items():
        if spark.conf.isModifiable(name):
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_list(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "tenant_report" in out and "streaming_point_totals" in out


def test_run_and_write(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "sources")
    assert main(["member_sources", "--tables", sf0001, "--out", out, "--format", "csv"]) == 0
    assert spark.read.option("header", "true").csv(out).count() > 0


@pytest.mark.parametrize("job", CUSTOMER_VIEWS)
def test_customer_views_under_the_library_settings(spark, sf0001, tmp_path, job):
    usual = sorted(map(str, getattr(jobs, job)(spark, sf0001).collect()))
    assert main([job, "--tables", sf0001, "--out", str(tmp_path / "out")]) == 0
    assert sorted(map(str, spark.read.parquet(str(tmp_path / "out")).collect())) == usual


def test_reports_end_today_unless_told(sf0001, tmp_path, spark):
    assert main(["member_growth_report", "--tables", sf0001, "--out", str(tmp_path / "out")]) == 0
    days = [row[0] for row in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert len(days) == 7 and max(map(str, days))[:10] == str(dt.date.today() - dt.timedelta(days=1))
