"""Approximate buyer counts stay within 5% of the exact counts; plans stay in the JVM."""

import pytest

from mallpulse import jobs


def _close(est, exact):
    if exact is None:
        return est is None
    if exact == 0:
        return est == 0
    return abs(est - exact) <= 0.05 * exact


def test_approx_mall_buyers(spark, sf001):
    exact = {r.mall_name: r for r in jobs.mall_sales_report(spark, sf001, end="2015-12-14").collect()}
    approx = {r.mall_name: r for r in jobs.approx_mall_buyers(spark, sf001, end="2015-12-14").collect()}
    assert set(exact) == set(approx)
    for name, row in approx.items():
        assert _close(row.n_uniq_member_approx, exact[name].n_uniq_member)
        assert _close(row.cum_unique_purchaser_approx, exact[name].cum_unique_purchaser)
        assert row.n_transaction == exact[name].n_transaction
        assert row.total_purchase == exact[name].total_purchase


def test_approx_tenant_buyers(spark, sf001):
    exact = {r.shop_id: r for r in jobs.shop_period_kpis(spark, sf001, end="2015-12-14").collect()}
    approx = {r.shop_id: r for r in jobs.approx_tenant_buyers(spark, sf001, end="2015-12-14").collect()}
    assert set(exact) == set(approx)
    for shop, row in approx.items():
        assert _close(row.last_buyers_approx, exact[shop].last_unique_purchaser)
        assert _close(row.current_buyers_approx, exact[shop].current_unique_purchaser)
        assert _close(row.cum_buyers_approx, exact[shop].cum_unique_purchaser)


def test_approx_cumulative_purchasers(spark, sf001):
    exact = {r.mall_name: r.cum_unique_purchaser for r in jobs.cumulative_purchasers(spark, sf001, end="2015-12-14").collect()}
    approx = {r.mall_name: r.cum_unique_purchaser_approx
              for r in jobs.approx_cumulative_purchasers(spark, sf001, end="2015-12-14").collect()}
    assert set(exact) == set(approx)
    assert all(_close(approx[k], exact[k]) for k in exact)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["mall_sales_report", "tenant_report", "member_growth_report",
                                 "tenant_report_backfill", "input_quality_checks"])
def test_no_python_in_plans(spark, sf001, job):
    plan = _plan(getattr(jobs, job)(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_window_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(jobs.eligible_sales(spark, sf001, end="2015-12-14"))
    assert "PushedFilters: [IsNotNull(invoice_original_amount), GreaterThan(invoice_original_amount,0.00)" in plan
    assert "GreaterThanOrEqual(transaction_datetime" in plan


def test_growth_reads_members_once(spark, sf001):
    plan = _plan(jobs.member_growth_report(spark, sf001, end="2015-12-14"))
    assert plan.count("loyalty_member.parquet") == 1


def test_dimensions_are_broadcast(spark, sf001):
    plan = _plan(jobs.tenant_directory(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(tuple, jobs.mall_sales_report(spark, sf001, end="2015-12-14").collect()))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far = sorted(map(tuple, jobs.mall_sales_report(spark, sf001, end="2015-12-14").collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == far


def test_approx_without_broadcast_matches(spark, sf001):
    """With every table treated as too big to broadcast, the key-first freeze gives the same rows."""
    from mallpulse.plans import approx
    from mallpulse.sources import LoyaltyTables
    import datetime as dt
    small = LoyaltyTables.from_folder(spark, sf001)
    big = LoyaltyTables.from_folder(spark, sf001, broadcast_max_rows=0)
    end = dt.date(2015, 12, 14)
    for build in (approx.approx_mall_buyers, approx.approx_tenant_buyers):
        assert sorted(map(tuple, build(big, end).collect())) == sorted(map(tuple, build(small, end).collect()))
    plan = _plan(approx.approx_tenant_buyers(big, end))
    assert "LeftSemi" in plan


def test_corrected_history_key_first_matches(spark, sf001):
    from mallpulse.config import CorrectionRule
    from mallpulse.operators.sales import corrected_history
    from mallpulse.sources import LoyaltyTables
    import datetime as dt
    t = LoyaltyTables.from_folder(spark, sf001)
    rules = [CorrectionRule()]
    cutoff = dt.datetime(2015, 12, 14)
    direct = corrected_history(t.purchase, t.loyalty_member, cutoff, rules)
    keyed = corrected_history(t.purchase, t.loyalty_member, cutoff, rules, member_is_small=False)
    assert sorted(map(tuple, keyed.collect())) == sorted(map(tuple, direct.collect()))


def test_reports_without_any_broadcast_match(spark, odd):
    """The shuffle-join plans used for tables too big to broadcast give the same reports."""
    import datetime as dt
    from mallpulse.plans.mall_sales import mall_sales_report
    from mallpulse.plans.tenant import tenant_report
    from mallpulse.sources import LoyaltyTables
    end = dt.date(2015, 12, 14)
    normal = LoyaltyTables.from_folder(spark, odd)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = LoyaltyTables.from_folder(spark, odd, broadcast_max_rows=0)
        for build in (mall_sales_report, tenant_report):
            plan = _plan(build(shuffled, end))
            assert "BroadcastHashJoin" not in plan
            got = build(shuffled, end).collect()
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
            want = build(normal, end).collect()
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
            assert [tuple(r) for r in got] == [tuple(r) for r in want]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
