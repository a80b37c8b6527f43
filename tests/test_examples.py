"""Worked examples with exact expected rows, one assertion per rule that is easy to get wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fixtures import T, example_tables, frame, versions
from meterwise.functions.periods import Periods
from meterwise.operators import usage
from meterwise.plans import reports


def _counts(df, period_col):
    return {(r[period_col].isoformat(), r.organization_id): r.asin_count for r in df.collect()}


def test_monthly_usage_follows_every_rule(spark):
    t = example_tables(spark)
    got = _counts(usage.asin_count_by_month(t["segment_version"], t["segment"], t["organization"], "2024-01-01", "2024-03-31"), "month")
    assert {k: v for k, v in got.items() if k[0] == "2024-01-01"} == {("2024-01-01", 1): 5, ("2024-01-01", 2): 4, ("2024-01-01", 4): 1}
    # D counts from March 1, E falls to another tenant's deactivation, G to the combined pause rule,
    # H and J are the moved baseline and M was created after the month's last whole second.
    assert {k: v for k, v in got.items() if k[0] == "2024-03-01"} == {("2024-03-01", 1): 3, ("2024-03-01", 2): 2}


def test_instant_usage_at_midnight(spark):
    t = example_tables(spark)
    got = _counts(usage.asin_count_as_of(t["segment_version"], t["segment"], t["organization"], "2024-03-10", "2024-03-10"), "day")
    assert got == {("2024-03-10", 1): 3, ("2024-03-10", 2): 1, ("2024-03-10", 4): 1}


def test_exclusion_sets_of_march(spark):
    t = example_tables(spark)
    sets = usage.UsageSets(t["segment_version"], t["segment"], Periods.months("2024-03-01", "2024-03-01"))
    assert {r.product_id for r in sets.gone.collect()} == {"E"}
    assert {r.version_id for r in sets.baseline.collect()} == {11, 12}
    assert {r.product_id for r in sets.paused.collect()} == {"F", "G"}
    assert {r.segment_id for r in sets.paused.collect()} == {10, 21}


def test_daily_report_rows_and_order(spark):
    t = example_tables(spark)
    rows = reports.asin_usage_daily(t, "2024-03-05", "2024-03-05").orderBy(*reports.asin_usage_order()).collect()
    assert [(r.org_id, r.name, r.has_access_to_segment, r.segment_count, r.asin_count) for r in rows] == [
        (2, "Bolt", True, 2, 2), (3, "Cove", True, None, None), (1, "Acme", False, 2, 3),
    ]
    assert rows[0].date == dt.datetime(2024, 3, 5)


def test_daily_report_repeats_the_month_and_matches_monthly(spark):
    t = example_tables(spark)
    daily = reports.asin_usage_daily(t, "2024-03-01", "2024-03-31").drop("date").distinct()
    monthly = reports.asin_usage_monthly(t, "2024-03-01", "2024-03-31").drop("date")
    assert daily.count() == 3
    assert sorted(daily.collect()) == sorted(monthly.collect())


def _with_null_version(spark, **times):
    t = example_tables(spark)
    extra = dict(version_id=17, segment_id=40, product_id=None, created_at=T(2024, 1, 5), **times)
    t["segment_version"] = frame(spark, "segment_version", versions() + [extra])
    return t


def test_null_in_deactivated_products_empties_the_month(spark):
    t = _with_null_version(spark, inactive_at=T(2024, 3, 15))
    got = usage.asin_count_by_month(t["segment_version"], t["segment"], t["organization"], "2024-03-01", "2024-03-31")
    assert got.count() == 0


def test_null_in_paused_products_drops_paused_segments(spark):
    t = _with_null_version(spark, paused_at=T(2024, 2, 10))
    got = _counts(usage.asin_count_by_month(t["segment_version"], t["segment"], t["organization"], "2024-03-01", "2024-03-31"), "month")
    assert got == {("2024-03-01", 1): 2, ("2024-03-01", 2): 1}


def test_poison_flags(spark):
    t = _with_null_version(spark, inactive_at=T(2024, 3, 15))
    flags = usage.usage_null_poison_periods(t["segment_version"], t["segment"], spark, "2024-02-01", "2024-03-31").collect()
    assert {(r.period.isoformat(), r.gone_has_null) for r in flags} == {("2024-02-01", False), ("2024-03-01", True)}


def test_billing_entity_ad_data(spark):
    t = example_tables(spark)
    rows = reports.billing_entity_ad_daily(t, "2024-03-10", "2024-03-10").orderBy("billing_entity_id").collect()
    assert [(r.billing_entity_id, r.attributed_sales_14_day__sum, r.cost__sum) for r in rows] == [
        (1, Decimal("155.00000000"), Decimal("32.00000000")), (3, Decimal("55.00000000"), Decimal("22.00000000")),
    ]
    rollup = reports.entity_day_rollup(t, "2024-03-10", "2024-03-10")
    assert sorted(reports.ad_spend.active_entity_days(rollup).collect()) == sorted(rows)


def test_day_missing_from_calendar_has_no_billing_rows(spark):
    t = example_tables(spark, calendar_days=[dt.date(2024, 3, 9)])
    assert reports.billing_entity_ad_daily(t, "2024-03-10", "2024-03-10").count() == 0


def test_duplicated_link_leaves_billing_unchanged_and_doubles_campaigns(spark):
    t = example_tables(spark)
    before = sorted(reports.billing_entity_ad_daily(t, "2024-03-10", "2024-03-10").collect())
    twice = t["account_integration_profiles"].where(F.col("account_integration_id") == 102)
    t["account_integration_profiles"] = t["account_integration_profiles"].unionByName(twice)
    assert sorted(reports.billing_entity_ad_daily(t, "2024-03-10", "2024-03-10").collect()) == before
    counts = {r.organization_id: r.advertising_campaigns for r in reports.resources.ad_account_counts(
        t["account_integration"], t["account_integration_profiles"], t["ad_entity"], "2024-03-10", "2024-03-10").collect()}
    assert counts[3] == 2


def test_organization_resource_snapshot(spark):
    t = example_tables(spark)
    report = reports.org_resource_daily(t, "2024-03-10", "2024-03-10")
    assert tuple(report.columns) == reports.ORG_RESOURCE_COLUMNS and len(report.columns) == 40
    rows = {r.organization_id: r for r in report.collect()}
    assert set(rows) == {1, 2, 3, 4}
    got = {o: (r.billing_entity_id, r.advertising_integrations, r.advertising_accounts, r.advertising_marketplaces,
               r.advertising_campaigns, r.asin_usage) for o, r in rows.items()}
    assert got == {
        1: (1, 2, 1, 1, 4, 3),
        2: (1, 1, 2, 2, 3, 1),
        3: (3, None, 1, 1, 1, None),
        4: (4, 1, None, None, None, 1),
    }
    assert rows[1].org_members is None and rows[1].rulebooks is None
