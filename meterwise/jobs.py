"""Runnable jobs: one function per query, taking ``(spark, location)`` plus optional parameters.

``location`` is a folder of Parquet tables (``<name>.parquet`` or ``<name>/``), normally a staged
snapshot (:func:`warehouse_snapshot_stage`). Each job reads only the tables it needs, with
their declared schema, and returns a lazy DataFrame; export jobs also write their CSV files.

Date windows default to :data:`WINDOWS`; pass ``start``/``end`` (ISO dates) for any other range.
The period is a column, so a long range is still one Spark job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.periods import Periods, as_date, date_lit, ts_lit
from meterwise.operators import ad_spend, entitlements, existing, forecast, organizations, quality, resources, usage
from meterwise.plans import comparison, dated, exports, reports
from meterwise.schemas import TABLES
from meterwise.session import materialize, run_dir
from meterwise.sources import load_tables, read_table, stage_snapshot
from meterwise.sources.warehouse import parquet_path

#: Default windows (start, end) by kind of query.
WINDOWS = {
    "months": ("2024-01-01", "2024-12-31"),
    "usage_days": ("2024-03-01", "2024-03-31"),
    "usage_report_days": ("2024-05-20", "2024-07-10"),
    "ad_days": ("2024-05-01", "2024-05-31"),
    "ad_months": ("2024-01-15", "2024-06-30"),
    "resource_days": ("2024-12-01", "2024-12-31"),
}
#: Default cutoff of the late-fact refresh: the previous export's run time.
LATE_CUTOFF = "2024-06-01 00:00:00"

USAGE_TABLES = ("segment_version", "segment", "organization")
AD_TABLES = ("organization", "account_integration", "account_integration_profiles", "ad_entity", "campaign_fact", "currency_conversion", "calendar")
REACH_TABLES = ("organization", "account_integration", "account_integration_profiles", "ad_entity")
RESOURCE_TABLES = ("organization", "organization_members", "segment", "segment_version", "account_integration", "account_integration_profiles", "ad_entity", "org_resource")
USAGE_REPORT_TABLES = ("organization", "permission_grant", "segment", "segment_version")


def _window(kind: str, start, end) -> tuple[dt.date, dt.date]:
    default = WINDOWS[kind]
    return as_date(start or default[0]), as_date(end or default[1])


def _load(spark: SparkSession, location: str, names) -> dict[str, DataFrame]:
    return load_tables(spark, location, names)


def _usage(spark, location):
    t = _load(spark, location, USAGE_TABLES)
    return t["segment_version"], t["segment"], t["organization"]


def _ad(spark, location):
    t = _load(spark, location, AD_TABLES)
    return tuple(t[n] for n in AD_TABLES)


def _reach(spark, location):
    t = _load(spark, location, REACH_TABLES)
    return tuple(t[n] for n in REACH_TABLES)


# -- entitlements ---------------------------------------------------------------------------------
def enabled_orgs(spark: SparkSession, location: str) -> DataFrame:
    """Organizations enabled and not locked: the rows of the product usage reports."""
    return entitlements.enabled_orgs(read_table(spark, location, "organization"))


def permission_holders(spark: SparkSession, location: str, codename: str = entitlements.SEGMENT_PERMISSION) -> DataFrame:
    """Grantee ids holding the segment-management permission, organization and group grants alike."""
    return entitlements.permission_holders(read_table(spark, location, "permission_grant"), codename)


def org_feature_access(spark: SparkSession, location: str, codename: str = entitlements.SEGMENT_PERMISSION) -> DataFrame:
    """Enabled, unlocked organizations with the never-NULL flag for managing product segments."""
    return entitlements.org_feature_access(read_table(spark, location, "organization"), read_table(spark, location, "permission_grant"), codename)


def enabled_segment_counts(spark: SparkSession, location: str) -> DataFrame:
    """Enabled segments per owning organization, demo segments included."""
    return entitlements.enabled_segment_counts(read_table(spark, location, "segment"))


# -- organizations -----------------------------------------------------------------------------------
def linked_organizations(spark: SparkSession, location: str) -> DataFrame:
    """Groups of organizations that share advertising profiles or customer-relationship ids."""
    t = _load(spark, location, ("organization", "account_integration", "account_integration_profiles"))
    return organizations.linked_organizations(*t.values())


def organization_access_review(spark: SparkSession, location: str) -> DataFrame:
    """Permissions each organization really holds beside those the reports credit it with."""
    t = _load(spark, location, ("organization", "permission_grant", "organization_group_members"))
    return organizations.organization_access_review(*t.values())


def organization_history_update(spark: SparkSession, location: str, today=None, history: str | None = None, output: str | None = None) -> DataFrame:
    """Record the organizations' changes since the last run, in a new copy of their history.

    ``history`` is the folder that the last run wrote to (``location`` by default). The table goes to
    ``output``, a new folder, as ``organization_history``; the next run takes that as its ``history``.
    """
    before = read_table(spark, history or location, "organization_history")
    after = organizations.organization_history_update(read_table(spark, location, "organization"), before, today or dt.date.today())
    if output is None:
        return materialize(after, "organization_history")
    after.write.mode("errorifexists").parquet(f"{output.rstrip('/')}/organization_history")
    return read_table(spark, output, "organization_history")


# -- usage metering ---------------------------------------------------------------------------------
def _periods(mode: str, start, end) -> Periods:
    kind = "months" if mode == "month" else "usage_days"
    first, last = _window(kind, start, end)
    return Periods.of(mode, first, last)


def live_versions(spark: SparkSession, location: str, start=None, end=None, mode: str = "month") -> DataFrame:
    """Non-demo version rows live in each period of the range (month windows or midnight instants)."""
    sv, seg, _ = _usage(spark, location)
    return usage.live_versions(sv, seg, _periods(mode, start, end))


def deactivated_products(spark: SparkSession, location: str, start=None, end=None, mode: str = "month") -> DataFrame:
    """Products with a non-demo version ending inside each period; no tenant bills them then."""
    sv, seg, _ = _usage(spark, location)
    return usage.deactivated_products(sv, seg, _periods(mode, start, end))


def migration_baseline_versions(spark: SparkSession, location: str, start=None, end=None, mode: str = "month") -> DataFrame:
    """Per period, the earliest live versions of each migrated segment, never billed."""
    sv, seg, _ = _usage(spark, location)
    return usage.migration_baseline_versions(sv, seg, _periods(mode, start, end))


def paused_products(spark: SparkSession, location: str, start=None, end=None, mode: str = "month") -> DataFrame:
    """Per period, products of non-baseline versions paused before it began and valid after it ended."""
    sv, seg, _ = _usage(spark, location)
    return usage.paused_products(sv, seg, _periods(mode, start, end))


def paused_segments(spark: SparkSession, location: str, start=None, end=None, mode: str = "month") -> DataFrame:
    """Per period, segments holding at least one paused non-baseline version."""
    sv, seg, _ = _usage(spark, location)
    return usage.paused_segments(sv, seg, _periods(mode, start, end))


def billable_versions(spark: SparkSession, location: str, start=None, end=None, mode: str = "month") -> DataFrame:
    """Live version rows that survive the deactivation, pause and baseline exclusions."""
    sv, seg, org = _usage(spark, location)
    return usage.billable_versions(sv, seg, org, _periods(mode, start, end))


def asin_count_by_month(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Billable distinct products per organization and calendar month."""
    return usage.asin_count_by_month(*_usage(spark, location), *_window("months", start, end))


def asin_count_as_of(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Billable distinct products per organization at midnight of each day."""
    return usage.asin_count_as_of(*_usage(spark, location), *_window("usage_days", start, end))


def asin_usage_daily_at_day(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Billable distinct products per organization over each whole day."""
    return usage.asin_usage_daily_at_day(*_usage(spark, location), *_window("usage_days", start, end))


def unbilled_products_by_month(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Products live at an organization in a month but not billed to it, with the reasons."""
    return usage.unbilled_products_by_month(*_usage(spark, location), *_window("months", start, end))


def billable_products_by_month(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Invoice detail: each distinct billable product of each organization and month."""
    return usage.billable_products_by_month(*_usage(spark, location), *_window("months", start, end))


def product_tenant_counts(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """For each month and billable product, how many organizations bill it."""
    return usage.product_tenant_counts(*_usage(spark, location), *_window("months", start, end))


def usage_by_segment_monthly(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Billable distinct products per organization, segment and month."""
    return usage.usage_by_segment_monthly(*_usage(spark, location), *_window("months", start, end))


def asin_count_by_month_approx(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Monthly billable products per organization estimated from mergeable sketches."""
    return usage.asin_count_by_month_approx(*_usage(spark, location), *_window("months", start, end))


def tracked_products_monthly_approx(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Estimated distinct products live in any tenant's segments, per month."""
    sv, seg, _ = _usage(spark, location)
    return usage.tracked_products_monthly_approx(sv, seg, *_window("months", start, end))


def cross_tenant_exclusions(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Products an organization loses from monthly usage only because of other tenants' versions."""
    return usage.cross_tenant_exclusions(*_usage(spark, location), *_window("months", start, end))


def pause_rule_drops(spark: SparkSession, location: str, start=None, end=None, mode: str = "month") -> DataFrame:
    """Unpaused live rows that the combined pause rule drops."""
    sv, seg, org = _usage(spark, location)
    periods = _periods(mode, start, end)
    return usage.pause_rule_drops(sv, seg, org, periods.first, periods.last, mode)


def usage_null_poison_periods(spark: SparkSession, location: str, start=None, end=None, mode: str = "month") -> DataFrame:
    """Per period, whether a NULL in an exclusion set empties that period's usage."""
    sv, seg, _ = _usage(spark, location)
    periods = _periods(mode, start, end)
    return usage.usage_null_poison_periods(sv, seg, spark, periods.first, periods.last, mode)


# -- advertising spend ------------------------------------------------------------------------------
def billing_entity_resolve(spark: SparkSession, location: str) -> DataFrame:
    """Each organization with the organization billed for it (its agency, or itself)."""
    return ad_spend.billing_entity_resolve(read_table(spark, location, "organization"))


def dangling_agency_orgs(spark: SparkSession, location: str) -> DataFrame:
    """Organizations whose agency names no organization; they vanish from billing reports."""
    return ad_spend.dangling_agency_orgs(read_table(spark, location, "organization"))


def active_org_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Distinct organization and advertising profile pairs connected through active links."""
    return ad_spend.active_org_profiles(read_table(spark, location, "account_integration"), read_table(spark, location, "account_integration_profiles"))


def duplicated_profile_links(spark: SparkSession, location: str) -> DataFrame:
    """Organization and profile pairs linked more than once, which inflate campaign counts."""
    return ad_spend.duplicated_profile_links(read_table(spark, location, "account_integration"), read_table(spark, location, "account_integration_profiles"))


def shared_campaign_entities(spark: SparkSession, location: str) -> DataFrame:
    """Campaigns reached by several billing entities, each billing them in full."""
    return ad_spend.shared_campaign_entities(*_reach(spark, location))


def entity_campaign_days(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Every campaign each billing entity reaches, on every calendar day of the range."""
    org, ai, aip, ae, _, _, cal = _ad(spark, location)
    return ad_spend.entity_campaign_days(org, ai, aip, ae, cal, *_window("ad_days", start, end))


def campaign_facts_usd(spark: SparkSession, location: str, start=None, end=None, currency: str = ad_spend.DEFAULT_CURRENCY) -> DataFrame:
    """Converted sales and cost per campaign and day at that day's rate."""
    return ad_spend.campaign_facts_usd(read_table(spark, location, "campaign_fact"), read_table(spark, location, "currency_conversion"), *_window("ad_days", start, end), currency)


def entity_day_rollup(spark: SparkSession, location: str, start=None, end=None, currency: str = ad_spend.DEFAULT_CURRENCY) -> DataFrame:
    """Converted sums per billing entity and calendar day, before dropping inactive days."""
    return ad_spend.entity_day_rollup(*_ad(spark, location), *_window("ad_days", start, end), currency)


def unattributed_campaign_spend(spark: SparkSession, location: str, start=None, end=None, currency: str = ad_spend.DEFAULT_CURRENCY) -> DataFrame:
    """Per day, spend on campaigns no billing entity reaches."""
    org, ai, aip, ae, facts, rates, _ = _ad(spark, location)
    return ad_spend.unattributed_campaign_spend(org, ai, aip, ae, facts, rates, *_window("ad_days", start, end), currency)


def facts_without_rate(spark: SparkSession, location: str, start=None, end=None, currency: str = ad_spend.DEFAULT_CURRENCY) -> DataFrame:
    """Fact rows the billing report drops for want of a conversion rate."""
    return ad_spend.facts_without_rate(read_table(spark, location, "campaign_fact"), read_table(spark, location, "currency_conversion"), *_window("ad_days", start, end), currency)


def duplicate_rate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Conversion-rate keys listed more than once, which multiply converted facts."""
    return ad_spend.duplicate_rate_keys(read_table(spark, location, "currency_conversion"))


def calendar_missing_days(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Days of the range missing from the calendar, where billing has no rows."""
    return ad_spend.calendar_missing_days(spark, read_table(spark, location, "calendar"), *_window("ad_days", start, end))


def fact_restatements(spark: SparkSession, location: str) -> DataFrame:
    """Campaign, ad group and day keys delivered more than once."""
    return ad_spend.fact_restatements(read_table(spark, location, "campaign_fact"))


def billing_entity_ad_daily(spark: SparkSession, location: str, start=None, end=None, currency: str = ad_spend.DEFAULT_CURRENCY) -> DataFrame:
    """The daily billing-entity ad report, without writing files."""
    return reports.billing_entity_ad_daily(_load(spark, location, AD_TABLES), *_window("ad_days", start, end), currency)


def billing_entity_ad_corrected(spark: SparkSession, location: str, start=None, end=None, currency: str = ad_spend.DEFAULT_CURRENCY) -> DataFrame:
    """Reported daily figures beside those without repeated facts and rate or calendar faults."""
    return ad_spend.billing_entity_ad_corrected(*_ad(spark, location), *_window("ad_days", start, end), currency)


def billing_entity_ad_adjustments(spark: SparkSession, location: str, start=None, end=None, cutoff: str = LATE_CUTOFF, currency: str = ad_spend.DEFAULT_CURRENCY) -> DataFrame:
    """Credits and debits owed because facts arrived after the run at ``cutoff``."""
    cut = dt.datetime.fromisoformat(str(cutoff))
    return ad_spend.billing_entity_ad_adjustments(*_ad(spark, location), *_window("ad_days", start, end), cut, currency)


def agency_client_statement(spark: SparkSession, location: str, start=None, end=None, currency: str = ad_spend.DEFAULT_CURRENCY) -> DataFrame:
    """Monthly sales and cost behind each billing entity's bill, by client organization."""
    return ad_spend.agency_client_statement(*_ad(spark, location), *_window("ad_months", start, end), currency)


def billing_entity_ad_monthly(spark: SparkSession, location: str, start=None, end=None, currency: str = ad_spend.DEFAULT_CURRENCY) -> DataFrame:
    """Monthly sums and active days per billing entity, over the daily report's days in range."""
    return reports.billing_entity_ad_monthly(_load(spark, location, AD_TABLES), *_window("ad_months", start, end), currency)


def billing_entity_monthly_summary(spark: SparkSession, location: str, start=None, end=None, currency: str = ad_spend.DEFAULT_CURRENCY) -> DataFrame:
    """Per billing entity and month: its organizations' usage beside its ad sums."""
    tables = _load(spark, location, AD_TABLES + ("segment", "segment_version"))
    return reports.billing_entity_monthly_summary(tables, *_window("ad_months", start, end), currency)


def agency_client_counts(spark: SparkSession, location: str) -> DataFrame:
    """Organizations billed through each billing entity, and how many are active."""
    return reports.agency_client_counts({"organization": read_table(spark, location, "organization")})


# -- resources --------------------------------------------------------------------------------------
def _resource_window(start, end):
    return _window("resource_days", start, end)


def integration_counts(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Integrations per organization stamped at each day's midnight."""
    return resources.integration_counts(read_table(spark, location, "account_integration"), *_resource_window(start, end))


def ad_account_counts(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Accounts, marketplaces and campaigns per organization through links stamped that day."""
    t = _load(spark, location, ("account_integration", "account_integration_profiles", "ad_entity"))
    return resources.ad_account_counts(t["account_integration"], t["account_integration_profiles"], t["ad_entity"], *_resource_window(start, end))


def automation_counts(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Enabled automation tasks stamped that day, in total and per named capability."""
    return resources.automation_counts(read_table(spark, location, "org_resource"), *_resource_window(start, end))


def seller_vendor_counts(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Seller and vendor integrations stamped that day and their marketplaces."""
    return resources.seller_vendor_counts(read_table(spark, location, "org_resource"), *_resource_window(start, end))


def keyword_counts(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Keyword subscriptions changed each day, enabled and not enabled."""
    return resources.keyword_counts(read_table(spark, location, "org_resource"), *_resource_window(start, end))


def non_free_keyword_counts(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """The keyword counts for keywords not managed downstream (the billable ones)."""
    return resources.non_free_keyword_counts(read_table(spark, location, "org_resource"), *_resource_window(start, end))


def rulebook_counts(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Rulebooks per organization stamped at each day's midnight."""
    return resources.rulebook_counts(read_table(spark, location, "org_resource"), *_resource_window(start, end))


def dashboard_counts(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Dashboards per organization stamped at each day's midnight."""
    return resources.dashboard_counts(read_table(spark, location, "org_resource"), *_resource_window(start, end))


def member_counts(spark: SparkSession, location: str) -> DataFrame:
    """Membership rows per organization, the same on every report day."""
    return resources.member_counts(read_table(spark, location, "organization_members"))


def dsp_counts(spark: SparkSession, location: str) -> DataFrame:
    """DSP accounts and advertisers per organization through active links."""
    t = _load(spark, location, ("account_integration", "account_integration_profiles", "ad_entity"))
    return resources.dsp_counts(t["account_integration"], t["account_integration_profiles"], t["ad_entity"])


def orgs_as_of(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Organizations existing on each day of the range, with their billing entity."""
    return resources.orgs_as_of(read_table(spark, location, "organization"), *_resource_window(start, end))


def midnight_stamp_coverage(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Per source and day, rows changed against rows stamped exactly at midnight."""
    t = _load(spark, location, ("account_integration", "account_integration_profiles", "org_resource"))
    return resources.midnight_stamp_coverage(t["account_integration"], t["account_integration_profiles"], t["org_resource"], *_resource_window(start, end))


def resources_existing_daily(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Per day, organization and measure, what exists beside what the daily snapshot reports."""
    names = ("organization_members", "account_integration", "account_integration_profiles", "ad_entity", "org_resource")
    t = _load(spark, location, names)
    return existing.resources_existing_daily(*[t[n] for n in names], *_resource_window(start, end))


def resource_cap_overage_daily(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Per day, organizations whose reported resources exceed their plan caps."""
    return reports.resource_cap_overage_daily(_load(spark, location, RESOURCE_TABLES), *_resource_window(start, end))


# -- usage reports ----------------------------------------------------------------------------------
def asin_cap_overage_monthly(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Monthly usage rows above the organization's product cap, with the excess."""
    return reports.asin_cap_overage_monthly(_load(spark, location, USAGE_TABLES), *_window("months", start, end))


def asin_usage_forecast(spark: SparkSession, location: str, start=None, end=None, ahead: int = 3) -> DataFrame:
    """Billable products expected per organization in the months after the range, beside its cap."""
    return forecast.asin_usage_forecast(*_usage(spark, location), *_window("months", start, end), ahead)


def asin_usage_month_over_month(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Monthly usage beside the previous calendar month's and the change."""
    return reports.asin_usage_month_over_month(_load(spark, location, USAGE_TABLES), *_window("months", start, end))


def daily_vs_monthly_usage_gap(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Per day, usage at midnight beside the monthly figure the daily report shows."""
    return reports.daily_vs_monthly_usage_gap(_load(spark, location, USAGE_TABLES), *_window("usage_report_days", start, end))


# -- quality ----------------------------------------------------------------------------------------
def segment_version_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Version rows with malformed product ids, reversed validity or unknown segments."""
    return quality.segment_version_anomalies(read_table(spark, location, "segment_version"), read_table(spark, location, "segment"))


def orphan_references(spark: SparkSession, location: str) -> DataFrame:
    """For each reference between tables, the rows pointing at nothing."""
    names = ("organization", "organization_members", "segment", "segment_version", "account_integration", "account_integration_profiles", "ad_entity", "campaign_fact", "org_resource")
    return quality.orphan_references(_load(spark, location, names))


# -- snapshot and exports ---------------------------------------------------------------------------
def warehouse_snapshot_stage(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Stage all twelve tables from ``location`` into ``target`` (a fresh shared folder by default)."""
    destination = target or run_dir(spark, "snapshot")
    return stage_snapshot(spark, load_tables(spark, location, TABLES), destination)


def asin_usage_daily_export(spark: SparkSession, location: str, start=None, end=None, output: str | None = None) -> DataFrame:
    """Daily product usage report, one results_YYYY-MM-DD.csv per day."""
    tables = _load(spark, location, USAGE_REPORT_TABLES)
    return exports.asin_usage_daily_export(tables, *_window("usage_report_days", start, end), output or run_dir(spark, "exports"))


def asin_usage_monthly_export(spark: SparkSession, location: str, start=None, end=None, output: str | None = None) -> DataFrame:
    """Monthly product usage report, one monthly/results_<month end>.csv per month."""
    tables = _load(spark, location, USAGE_REPORT_TABLES)
    return exports.asin_usage_monthly_export(tables, *_window("months", start, end), output or run_dir(spark, "exports"))


def billing_entity_ad_daily_export(spark: SparkSession, location: str, start=None, end=None, output: str | None = None, currency: str = ad_spend.DEFAULT_CURRENCY) -> DataFrame:
    """Daily billing-entity ad data, one CSV per day (header-only when empty)."""
    tables = _load(spark, location, AD_TABLES)
    return exports.billing_entity_ad_daily_export(tables, *_window("ad_days", start, end), output or run_dir(spark, "exports"), currency)


def org_resource_daily_export(spark: SparkSession, location: str, start=None, end=None, output: str | None = None) -> DataFrame:
    """The daily 40-column resource snapshot, one CSV per day."""
    tables = _load(spark, location, RESOURCE_TABLES)
    return exports.org_resource_daily_export(tables, *_resource_window(start, end), output or run_dir(spark, "exports"))


def reports_to_today(spark: SparkSession, location: str, today=None, output: str | None = None, snapshot: str | None = None) -> DataFrame:
    """Stage one snapshot and write all four reports from it, up to ``today``; lists the files."""
    staged = snapshot or run_dir(spark, "snapshot")
    warehouse_snapshot_stage(spark, location, staged)
    return exports.reports_to_today(load_tables(spark, staged, TABLES), today or dt.date.today(), output or run_dir(spark, "exports"))


def reports_backfill_dated(spark: SparkSession, location: str, start=None, end=None, output: str | None = None, history: str | None = None) -> DataFrame:
    """All four reports with the organizations' agency, status and caps of each period; counts what that changes.

    ``history`` is the folder with ``organization_history`` (``location`` by default).
    """
    recorded = read_table(spark, history or location, "organization_history")
    tables = _load(spark, location, TABLES)
    return dated.reports_backfill_dated(tables, recorded, *_window("ad_days", start, end), output or run_dir(spark, "exports"))


def compare_exports(spark: SparkSession, location: str, folder: str, start=None, end=None) -> DataFrame:
    """Cells in which the CSV files below ``folder`` differ from the four reports computed now."""
    return comparison.compare_exports(_load(spark, location, TABLES), folder, *_window("ad_days", start, end))


def billing_entity_ad_late_refresh(spark: SparkSession, location: str, start=None, end=None, cutoff: str = LATE_CUTOFF, output: str | None = None, currency: str = ad_spend.DEFAULT_CURRENCY) -> DataFrame:
    """Rewrite only the daily billing files of days that received facts after ``cutoff``."""
    tables = _load(spark, location, AD_TABLES)
    return exports.billing_entity_ad_late_refresh(tables, *_window("ad_days", start, end), cutoff, output or run_dir(spark, "exports"), currency)


def sql_params(name: str) -> dict[str, str]:
    """Parameters of query ``name``'s SQL statement (:mod:`meterwise.sqlspec`) for its default window."""
    kinds = {
        "asin_count_as_of": "usage_days",
        "asin_usage_daily_at_day": "usage_days",
        "asin_usage_daily_export": "usage_report_days",
        "daily_vs_monthly_usage_gap": "usage_report_days",
        "agency_client_statement": "ad_months",
        "billing_entity_ad_monthly": "ad_months",
        "billing_entity_monthly_summary": "ad_months",
    }
    ad = {"billing_entity_ad_daily", "billing_entity_ad_corrected", "billing_entity_ad_adjustments", "entity_campaign_days", "campaign_facts_usd", "entity_day_rollup", "unattributed_campaign_spend",
          "facts_without_rate", "calendar_missing_days", "billing_entity_ad_daily_export",
          "billing_entity_ad_late_refresh", "billing_entity_ad_stream"}
    resource = {"integration_counts", "ad_account_counts", "automation_counts", "seller_vendor_counts",
                "keyword_counts", "non_free_keyword_counts", "rulebook_counts", "dashboard_counts", "orgs_as_of",
                "midnight_stamp_coverage", "resource_cap_overage_daily", "resources_existing_daily", "org_resource_daily_export",
                "automation_counts_stream"}
    kind = kinds.get(name) or ("ad_days" if name in ad else "resource_days" if name in resource else "months")
    start, end = WINDOWS[kind]
    params = {"start": start, "end": end, "cutoff": LATE_CUTOFF, "today": dt.date.today().isoformat()}
    if name == "asin_usage_month_over_month":
        first = as_date(start)
        before = dt.date(first.year - 1, 12, 1) if first.month == 1 else dt.date(first.year, first.month - 1, 1)
        params.update(start=before.isoformat(), report_start=start)
    return params


# -- streams ----------------------------------------------------------------------------------------
def _table_path(spark: SparkSession, location: str, name: str) -> str:
    return parquet_path(spark, location, name)


def billing_entity_ad_stream(spark: SparkSession, location: str, start=None, end=None, state: str | None = None, output: str | None = None, currency: str = ad_spend.DEFAULT_CURRENCY) -> DataFrame:
    """Stream ``campaign_fact`` from ``location``; other tables are read statically."""
    from meterwise.streaming.billing import billing_entity_ad_stream as run
    home = state or run_dir(spark, "streams/billing_entity_ad")
    tables = _load(spark, location, [n for n in AD_TABLES if n != "campaign_fact"])
    return run(spark, _table_path(spark, location, "campaign_fact"), tables, *_window("ad_days", start, end), home, output or f"{home}/exports", currency)


def asin_count_stream(spark: SparkSession, location: str, start=None, end=None, state: str | None = None) -> DataFrame:
    """Stream ``segment_version`` from ``location``; segments and organizations are static."""
    from meterwise.streaming.usage import asin_count_stream as run
    home = state or run_dir(spark, "streams/asin_count")
    t = _load(spark, location, ("segment", "organization"))
    return run(spark, _table_path(spark, location, "segment_version"), t["segment"], t["organization"], *_window("months", start, end), home)


def automation_counts_stream(spark: SparkSession, location: str, start=None, end=None, state: str | None = None) -> DataFrame:
    """Stream ``org_resource`` from ``location`` into running automation counts."""
    from meterwise.streaming.resources import automation_counts_stream as run
    home = state or run_dir(spark, "streams/automation_counts")
    return run(spark, _table_path(spark, location, "org_resource"), *_resource_window(start, end), home)
