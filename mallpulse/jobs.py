"""Ready-to-run jobs: each takes a session and the folder holding the source tables.

Every job reads the source tables from ``tables_dir`` (Parquet datasets named after the
tables), applies the programme's settings and returns the result as a DataFrame. Reporting
parameters default to the seven days before the day of the run; pass ``end``, ``days`` and the
other keywords to choose another period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from . import config as C
from .config import DEFAULT_DAYS, DEFAULT_SETTINGS, WEEK_ANCHOR, ReportSettings, as_date, as_datetime, period_end
from .operators import dimensions as dims
from .operators import growth, members, points, sales
from .plans import (approx, backfill, corrections, customers, diagnostics, mall_sales, member_growth, publish, return_forecast,
                    shop_offers, spend, tenant)
from .plans import visit_sequences as sequences
from .session import output_dir
from .sources import LoyaltyTables, clustered_history, report_store
from .streaming import buyer_weeks, first_purchases, views
from .streaming import shopping_trips as trips
from .streaming import uncredited_sales


def _tables(spark: SparkSession, tables_dir: str) -> LoyaltyTables:
    return LoyaltyTables.from_folder(spark, tables_dir)


# -- members and growth ------------------------------------------------------------------

def member_growth_report(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
                         settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily new and all-time members of the six reported channels over the window days."""
    return member_growth.member_growth_report(_tables(spark, tables_dir), period_end(end), days, settings)


def daily_growth(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
                 settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per listed channel and window day: sign-ups that day and all-time sign-ups so far."""
    timed = members.with_signup_time(_tables(spark, tables_dir).loyalty_member)
    return growth.daily_growth(timed, period_end(end), days, settings.channel_codes)


def growth_any_source(spark: SparkSession, tables_dir: str, end=None,
                      days: int = DEFAULT_DAYS) -> DataFrame:
    """Daily and all-time sign-ups for every code present, listed or not."""
    timed = members.with_signup_time(_tables(spark, tables_dir).loyalty_member)
    return growth.growth_any_source(timed, period_end(end), days)


def growth_full_history(spark: SparkSession, tables_dir: str, channel: str = "08") -> DataFrame:
    """One channel's daily sign-ups and running total from its first to its last sign-up day."""
    timed = members.with_signup_time(_tables(spark, tables_dir).loyalty_member)
    return growth.growth_full_history(timed, channel)


def member_growth_backfill(spark: SparkSession, tables_dir: str, first_end=C.DEFAULT_FIRST_END,
                           last_end=C.DEFAULT_LAST_END, days: int = DEFAULT_DAYS,
                           settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The growth report of every week from ``first_end`` to ``last_end`` in one job."""
    ends = C.report_ends(first_end, last_end, days)
    return member_growth.member_growth_backfill(_tables(spark, tables_dir), ends, days, settings)


def member_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sign-up codes as stored with their member counts."""
    return members.member_sources(_tables(spark, tables_dir).loyalty_member)


def parse_signup_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members whose sign-up text gives a time, with that time as a timestamp."""
    return members.timed_members(_tables(spark, tables_dir).loyalty_member)


def signup_time_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members whose sign-up time is missing or unreadable, set aside with the raw text."""
    return members.signup_time_quarantine(_tables(spark, tables_dir).loyalty_member)


def frozen_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of members whose account is frozen now."""
    return members.frozen_members(_tables(spark, tables_dir).loyalty_member)


# -- shops and leases --------------------------------------------------------------------

def shop_directory(spark: SparkSession, tables_dir: str,
                   settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Shops counted by the mall report with their site's name."""
    t = _tables(spark, tables_dir)
    return dims.shop_directory(t.shop, t.mall, settings.non_shop_ids)


def active_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active leases with the units they cover."""
    t = _tables(spark, tables_dir)
    return dims.active_contracts(t.contract, t.contract_shop_mapping)


def tenant_directory(spark: SparkSession, tables_dir: str,
                     settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The tenant report's rows: contracted shops in real malls with names and lease label."""
    rows = tenant.tenant_directory(_tables(spark, tables_dir), settings)
    return rows.select("shop_id", "shop_code", "shop_name", "mall_name", "category_sc", "contract_type")


def contract_type_labels(spark: SparkSession, tables_dir: str,
                         settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each lease with its type label."""
    return dims.contract_type_labels(_tables(spark, tables_dir).contract, settings.contract_labels)


# -- sales -------------------------------------------------------------------------------

def eligible_sales(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """Counted sales of the window: positive invoices by members who are not frozen."""
    t = _tables(spark, tables_dir)
    end = period_end(end)
    return sales.eligible_sales(t.purchase, t.members, end - dt.timedelta(days=days), end)


def correction_sales(spark: SparkSession, tables_dir: str,
                     settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Frozen members' positive sales that the correction rule adds back to shop history."""
    t = _tables(spark, tables_dir)
    return sales.correction_sales(t.purchase, t.members, settings.corrections)


def corrected_history(spark: SparkSession, tables_dir: str, cutoff=None,
                      settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct counted sales before ``cutoff`` with the correction sales added."""
    t = _tables(spark, tables_dir)
    small = t.is_small("loyalty_member")
    return sales.corrected_history(t.purchase, t.members if small else t.loyalty_member, as_datetime(cutoff or period_end(None)),
                                   settings.corrections, member_is_small=small)


def shop_period_kpis(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
                     settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per shop: buyers, spend and transactions before, in and up to the end of the period."""
    return tenant.shop_period_kpis(_tables(spark, tables_dir), period_end(end), days, settings)


def point_issues(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """Points credited in the window to members who are not frozen."""
    t = _tables(spark, tables_dir)
    end = period_end(end)
    return points.point_issues(t.point_issue, t.members, end - dt.timedelta(days=days), end)


def duplicate_point_issues(spark: SparkSession, tables_dir: str, end=None,
                           days: int = DEFAULT_DAYS) -> DataFrame:
    """Sales ids credited more than once in the window's point rows."""
    return points.duplicate_point_issues(point_issues(spark, tables_dir, end, days))


# -- mall sales --------------------------------------------------------------------------

def cumulative_purchasers(spark: SparkSession, tables_dir: str, end=None,
                          settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """All-time distinct buyers per mall name before ``end``."""
    return mall_sales.cumulative_purchasers(_tables(spark, tables_dir), period_end(end), settings)


def mall_kpis(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
              settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per mall name: window buyers, spend, transactions and average spend."""
    return mall_sales.mall_kpis(_tables(spark, tables_dir), period_end(end), days, settings)


def mall_points(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
                settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per mall name: points credited in the window on the window's counted sales."""
    return mall_sales.mall_points(_tables(spark, tables_dir), period_end(end), days, settings)


def mall_sales_report(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
                      settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The weekly mall sales report."""
    return mall_sales.mall_sales_report(_tables(spark, tables_dir), period_end(end), days, settings)


def mall_sales_real_malls(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
                          settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The mall sales report over real shopping malls only."""
    return mall_sales.mall_sales_report(_tables(spark, tables_dir), period_end(end), days, settings,
                                        real_malls_only=True)


def mall_sales_report_custom_period(spark: SparkSession, tables_dir: str, end=None, days: int = 30,
                                    settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The mall sales report for a period of any length (30 days by default)."""
    return mall_sales.mall_sales_report(_tables(spark, tables_dir), period_end(end), days, settings)


# -- tenants -----------------------------------------------------------------------------

def _history(spark: SparkSession, history_dir: str | None) -> DataFrame | None:
    """The maintained distinct sales history at ``history_dir``, if one is named."""
    if history_dir is None:
        return None
    return LoyaltyTables.from_frames(spark, {"purchase": spark.read.parquet(history_dir)}).purchase


def tenant_report(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
                  settings: ReportSettings = DEFAULT_SETTINGS, history_dir: str | None = None) -> DataFrame:
    """The weekly tenant report.

    ``history_dir`` names a maintained distinct sales history (``purchase_history_dedup`` or
    ``streaming_purchase_dedup``); its history figures are then read from it without
    de-duplicating the whole sales table.
    """
    return tenant.tenant_report(_tables(spark, tables_dir), period_end(end), days, settings,
                                history=_history(spark, history_dir))


def tenant_report_monthly(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
                          settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The tenant report with history figures bounded by the printed month labels."""
    return tenant.tenant_report(_tables(spark, tables_dir), period_end(end), days, settings, monthly=True)


def tenant_report_with_sales(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
                             settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The tenant report limited to shops with a sale in any of its three sets."""
    return tenant.tenant_report(_tables(spark, tables_dir), period_end(end), days, settings, with_sales_only=True)



# -- backfills and weekly figures ----------------------------------------------------------

def mall_sales_backfill(spark: SparkSession, tables_dir: str, first_end=C.DEFAULT_FIRST_END,
                        last_end=C.DEFAULT_LAST_END, days: int = DEFAULT_DAYS,
                        settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The mall sales report of every week from ``first_end`` to ``last_end`` in one job."""
    ends = C.report_ends(first_end, last_end, days)
    return backfill.mall_sales_backfill(_tables(spark, tables_dir), ends, days, settings)


def tenant_report_backfill(spark: SparkSession, tables_dir: str, first_end=C.DEFAULT_FIRST_END,
                           last_end=C.DEFAULT_LAST_END, days: int = DEFAULT_DAYS,
                           settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The tenant report of every week from ``first_end`` to ``last_end`` in one job."""
    ends = C.report_ends(first_end, last_end, days)
    return backfill.tenant_report_backfill(_tables(spark, tables_dir), ends, days, settings)


def shop_weekly_kpis(spark: SparkSession, tables_dir: str, anchor=WEEK_ANCHOR) -> DataFrame:
    """Per shop and reporting week over the whole history: buyers, spend and transactions."""
    return backfill.shop_weekly_kpis(_tables(spark, tables_dir), as_date(anchor))


# -- approximate buyers --------------------------------------------------------------------

def approx_mall_buyers(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
                       settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Mall report buyer counts estimated with sketches."""
    return approx.approx_mall_buyers(_tables(spark, tables_dir), period_end(end), days, settings)


def approx_tenant_buyers(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
                         settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per shop buyers before, in and up to the end of the period, estimated with sketches."""
    return approx.approx_tenant_buyers(_tables(spark, tables_dir), period_end(end), days, settings)


def approx_cumulative_purchasers(spark: SparkSession, tables_dir: str, end=None,
                                 settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """All-time buyers per mall name estimated with sketches."""
    return approx.approx_cumulative_purchasers(_tables(spark, tables_dir), period_end(end), settings)


# -- data checks ---------------------------------------------------------------------------

def orphan_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows naming an unknown shop or card."""
    return diagnostics.orphan_sales(_tables(spark, tables_dir))


def duplicate_sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows delivered more than once with identical content."""
    return diagnostics.duplicate_sales_rows(_tables(spark, tables_dir))


def conflicting_sales_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales ids delivered in several different versions."""
    return diagnostics.conflicting_sales_ids(_tables(spark, tables_dir))


def orphan_point_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points credited against sales ids that no sales row has."""
    return diagnostics.orphan_point_issues(_tables(spark, tables_dir))


def unmapped_contract_types(spark: SparkSession, tables_dir: str,
                            settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Active leases whose type code has no label."""
    return diagnostics.unmapped_contract_types(_tables(spark, tables_dir), settings)


def multi_contract_shops(spark: SparkSession, tables_dir: str,
                         settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Shops listed several times in the tenant report."""
    return diagnostics.multi_contract_shops(_tables(spark, tables_dir), settings)


def mall_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site names shared by several sites."""
    return diagnostics.mall_name_collisions(_tables(spark, tables_dir))


def tenant_report_absent_shops(spark: SparkSession, tables_dir: str, end=None,
                               settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Shops with counted sales that the tenant report leaves out, with the reason."""
    return diagnostics.tenant_report_absent_shops(_tables(spark, tables_dir), period_end(end), settings)


def late_arriving_sales(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
                        run_time=None) -> DataFrame:
    """Per shop: window sales that arrived after the report ran (default: a day after the end)."""
    run = as_datetime(run_time) if run_time is not None else None
    return diagnostics.late_arriving_sales(_tables(spark, tables_dir), period_end(end), days, run)


def window_duplicate_sales(spark: SparkSession, tables_dir: str, end=None,
                           days: int = DEFAULT_DAYS) -> DataFrame:
    """Per shop: repeated counted rows in the window that inflate its figures."""
    return diagnostics.window_duplicate_sales(_tables(spark, tables_dir), period_end(end), days)


def orphan_coupon_redemptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coupons redeemed against a sales id that no sales row has."""
    return diagnostics.orphan_coupon_redemptions(_tables(spark, tables_dir))


def input_quality_checks(spark: SparkSession, tables_dir: str,
                         settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per table and check, the rows breaking what the reports rely on."""
    return diagnostics.input_quality_checks(_tables(spark, tables_dir), settings)


def frozen_member_sales(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
                        settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per mall name: positive window sales of frozen members, which the reports leave out."""
    return diagnostics.frozen_sales_by_mall(_tables(spark, tables_dir), period_end(end), days, settings)


def sales_without_coupons(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
                          settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The window's counted mall sales without those carrying a coupon redeemed in the window."""
    return diagnostics.sales_without_coupons(_tables(spark, tables_dir), period_end(end), days, settings)


def coupon_sales_share(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
                       settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per mall name: window sales with and without a coupon redeemed in the window."""
    return diagnostics.coupon_sales_share(_tables(spark, tables_dir), period_end(end), days, settings)


def unattached_point_issues(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
                            settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per issue type: window points that no counted window sale carries."""
    return diagnostics.unattached_point_issues(_tables(spark, tables_dir), period_end(end), days, settings)


# -- publishing and history -----------------------------------------------------------------

def _location_key(path: str) -> str:
    import hashlib
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]


def weekly_loyalty_reports(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
                           run_date=None, out_dir: str | None = None,
                           settings: ReportSettings = DEFAULT_SETTINGS,
                           history_dir: str | None = None) -> DataFrame:
    """The scheduled weekly run: check sources, build the three reports, publish them dated.

    Reports go to ``out_dir`` (default: ``reports`` under the session's output folder) as
    ``<report>/run_date=<run_date>/``; ``run_date`` defaults to today, and ``end`` to ``run_date``.
    ``history_dir`` optionally names the maintained distinct sales history for the tenant
    report's history figures.
    """
    tables = LoyaltyTables.from_folder(spark, tables_dir, strict=True)
    out = out_dir or output_dir(spark, "reports")
    run = as_date(run_date) if run_date is not None else dt.date.today()
    return publish.weekly_loyalty_reports(spark, tables, out, as_date(end or run), days, run, settings,
                                          history=_history(spark, history_dir))


def write_reports(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
                  run_date=None, out_dir: str | None = None,
                  settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Publish the three weekly reports under ``run_date``; returns the rows written per report.

    ``run_date`` defaults to today, and ``end`` to ``run_date``.
    """
    tables = LoyaltyTables.from_folder(spark, tables_dir, strict=True)
    out = out_dir or output_dir(spark, "reports")
    run = as_date(run_date) if run_date is not None else dt.date.today()
    reports = publish.weekly_report_set(tables, as_date(end or run), days, settings)
    return report_store.write_reports(spark, reports, out, run)


def mall_sales_report_csv(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
                          run_date=None, out_dir: str | None = None,
                          settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Publish the mall sales report as a CSV file for spreadsheets; returns the rows of the file.

    ``run_date`` defaults to today, and ``end`` to ``run_date``.
    """
    run = as_date(run_date) if run_date is not None else dt.date.today()
    report = mall_sales_report(spark, tables_dir, end or run, days, settings)
    out = out_dir or output_dir(spark, "spreadsheets")
    return report_store.write_spreadsheet_csv(report, out, "sales_report", run, order="mall_name")


def source_table_snapshot(spark: SparkSession, tables_dir: str, snapshot_date=None,
                          out_dir: str | None = None) -> DataFrame:
    """Copy the source tables, checked against their declared schemas, under a snapshot date."""
    tables = LoyaltyTables.from_folder(spark, tables_dir, strict=True)
    out = out_dir or output_dir(spark, f"snapshots/{_location_key(tables_dir)}")
    snap = as_date(snapshot_date) if snapshot_date is not None else dt.date.today()
    return publish.source_table_snapshot(spark, tables, out, snap)


def purchase_history_dedup(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Merge the sales table into the de-duplicated sales history and return the history."""
    tables = _tables(spark, tables_dir)
    target = history_dir or output_dir(spark, f"purchase_history/{_location_key(tables_dir)}")
    return publish.purchase_history_dedup(spark, tables.purchase, target)


def clustered_sales_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the de-duplicated sales history up to date, lay it out by shop and time, and return it.

    ``sources.clustered_history.read_clustered`` answers questions about some shops and days from few files.
    """
    history = purchase_history_dedup(spark, tables_dir)
    out = out_dir or output_dir(spark, f"clustered_history/{_location_key(tables_dir)}")
    clustered_history.write_clustered(history, out)
    return clustered_history.read_clustered(spark, out, history.schema)


# -- streaming views ------------------------------------------------------------------------

def streaming_daily_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sign-ups and running totals per channel, kept current by a stream over members."""
    return views.streaming_daily_signups(spark, tables_dir)


def streaming_mall_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mall and day: buyers, spend and transactions, kept current by a stream over sales."""
    return views.streaming_mall_daily_sales(spark, tables_dir)


def streaming_point_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily point totals per issue type, kept current by a stream over point rows."""
    return views.streaming_point_totals(spark, tables_dir)


def streaming_purchase_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales history without re-deliveries, appended to by a stream over sales."""
    return views.streaming_purchase_dedup(spark, tables_dir)


def streaming_shop_running_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop all-time figures over distinct counted sales, kept current by a stream."""
    return views.streaming_shop_running_kpis(spark, tables_dir)


def first_purchase_store(spark: SparkSession, tables_dir: str,
                         settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """First counted purchase per shop or mall and member, kept current from arriving sales."""
    return first_purchases.first_purchase_store(spark, tables_dir, settings)


def shopping_trips(spark: SparkSession, tables_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Members' shopping trips: purchases that belong to one visit, kept current as sales arrive."""
    return trips.shopping_trips(spark, tables_dir, settings=settings)


def uncredited_sales_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members' sales that earned no points within three days, each reported once."""
    return uncredited_sales.uncredited_sales_alerts(spark, tables_dir)


# -- members as customers --------------------------------------------------------------------

def member_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buying members scored by recency, frequency and spend."""
    return customers.member_rfm_scores(_tables(spark, tables_dir))


def shop_shared_buyers(spark: SparkSession, tables_dir: str,
                       settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """For every two shops, how many members bought in both."""
    return customers.shop_shared_buyers(_tables(spark, tables_dir), settings)


def shop_points_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop and month: how many of the members' sales were credited with points."""
    return customers.shop_points_coverage(_tables(spark, tables_dir))


def coupon_campaign_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coupon type and month of issue: coupons issued and redeemed, and the sales behind them."""
    return customers.coupon_campaign_results(_tables(spark, tables_dir))


def signup_cohort_retention(spark: SparkSession, tables_dir: str,
                            settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per channel and month of sign-up: members who buy in each later month, and their spend."""
    return customers.signup_cohort_retention(_tables(spark, tables_dir), settings)


def member_shop_offers(spark: SparkSession, tables_dir: str, offers: int = 5,
                       settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per buying member, the shops they have not bought in yet that suit them best."""
    return shop_offers.member_shop_offers(_tables(spark, tables_dir), offers, settings)


def member_return_forecast(spark: SparkSession, tables_dir: str, as_of=None, horizon: int = 90) -> DataFrame:
    """How likely each buying member is to buy again within ``horizon`` days of ``as_of`` (default: today)."""
    return return_forecast.member_return_forecast(_tables(spark, tables_dir), period_end(as_of), horizon)


def visit_sequences(spark: SparkSession, tables_dir: str, share: str | float = "0.01",
                    settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Orders in which at least ``share`` of the members come to visit shops."""
    return sequences.visit_sequences(_tables(spark, tables_dir), share, settings)


# -- buyers, spend and points over the whole history ---------------------------------------------

def buyer_bitmaps(spark: SparkSession, tables_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Weekly, four-weekly and yearly distinct buyers per shop, site and overall, from a maintained store."""
    store = buyer_weeks.buyer_week_store(spark, tables_dir)
    return buyer_weeks.buyers_by_week(store, _tables(spark, tables_dir), settings)


def spend_quantiles(spark: SparkSession, tables_dir: str, settings: ReportSettings = DEFAULT_SETTINGS,
                    out_dir: str | None = None) -> DataFrame:
    """Median and top-tenth spend per shop and site, by month and overall.

    The monthly summaries are stored under ``out_dir`` (default: the session's output folder), and all
    figures are read from them.
    """
    tables, out = _tables(spark, tables_dir), out_dir or output_dir(spark, f"spend_summaries/{_location_key(tables_dir)}")
    summaries = spend.spend_summaries(tables)
    summaries.write.mode("overwrite").parquet(out)
    return spend.spend_quantiles(spark.read.schema(summaries.schema).parquet(out), tables, settings)


def unusual_shop_days(spark: SparkSession, tables_dir: str, weeks: int = 8, factor: int = 3) -> DataFrame:
    """Days on which a shop sold far more or less than on the same weekdays before."""
    return spend.unusual_shop_days(_tables(spark, tables_dir), weeks, factor)


def points_reversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which earlier credits each points reversal takes back, oldest first."""
    return points.points_reversals(_tables(spark, tables_dir).point_issue)


def report_corrections(spark: SparkSession, tables_dir: str, first_end=C.DEFAULT_FIRST_END, last_end=C.DEFAULT_LAST_END,
                       days: int = DEFAULT_DAYS, settings: ReportSettings = DEFAULT_SETTINGS, out_dir: str | None = None) -> DataFrame:
    """Figures of the weekly mall reports that have changed since they were published.

    The late sales rows behind the changed reports are stored under ``out_dir`` (default: the session's
    output folder), by report end.
    """
    tables, ends = _tables(spark, tables_dir), C.report_ends(first_end, last_end, days)
    out = out_dir or output_dir(spark, f"report_corrections/{_location_key(tables_dir)}")
    changed = corrections.report_corrections(tables, ends, days, settings)
    changed.write.mode("overwrite").parquet(f"{out}/figures")
    changed = spark.read.schema(changed.schema).parquet(f"{out}/figures")
    (corrections.late_sales(tables, ends, days).join(changed.select("end_date").distinct(), "end_date", "left_semi")
     .write.mode("overwrite").partitionBy("end_date").parquet(f"{out}/late_sales"))
    return changed


# -- added views ----------------------------------------------------------------------------

def tenant_mall_totals(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
                       settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per mall name of the tenant report: contracted shops and their figures, each shop once."""
    return tenant.tenant_mall_totals(_tables(spark, tables_dir), period_end(end), days, settings)


def channel_conversion(spark: SparkSession, tables_dir: str, end=None, days: int = DEFAULT_DAYS,
                       settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per channel and window day: new members and those who bought before the window's end."""
    return member_growth.channel_conversion(_tables(spark, tables_dir), period_end(end), days, settings)


__all__ = [name for name, value in dict(globals()).items()
           if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == __name__]
