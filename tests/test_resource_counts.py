"""Resource counts with expected rows written by hand. All organizations and resources are made up."""

from __future__ import annotations

import datetime as dt

from fixtures import T, frame
from meterwise.operators import existing, resources

DAY = dt.date(2024, 3, 10)
MIDNIGHT = T(2024, 3, 10)


def _resources(spark):
    base = dict(organization_id=1, created_at=T(2024, 3, 9, 12), updated_at=MIDNIGHT)
    task = dict(base, resource_type="automation_task", capability_id="time_parting", enabled_int=1)
    seller = dict(base, resource_type="seller_central_integration", seller_central_account_id=5, integration_type="seller_central")
    keyword = dict(base, resource_type="sov_keyword_subscription", updated_at=None, updated_date=DAY, downstream_managed=False)
    rows = [
        task, task, dict(task, enabled_int=0), dict(task, enabled_int=None), dict(task, capability_id=None),
        dict(task, updated_at=T(2024, 3, 10, 0, 0, 0, 1)), dict(task, organization_id=2, enabled_int=0),
        dict(seller, country="US"), dict(seller, region="US"), dict(seller, integration_type="vendor_central", region="EU"),
        dict(seller, seller_central_account_id=None, country="JP"),
        dict(keyword, subscription_state="enabled"), dict(keyword, subscription_state="paused"), dict(keyword, subscription_state=None),
        dict(keyword, subscription_state="enabled", downstream_managed=True), dict(keyword, subscription_state="enabled", downstream_managed=None),
        dict(base, resource_type="rulebook"), dict(base, resource_type="rulebook"),
        dict(base, resource_type="dashboard"), dict(base, resource_type="dashboard", updated_at=None),
    ]
    return frame(spark, "org_resource", [dict(row, resource_id=n) for n, row in enumerate(rows)])


def _rows(df):
    return sorted(tuple(row) for row in df.collect())


def test_counts_of_rows_stamped_on_a_day(spark):
    rows = _resources(spark)
    assert _rows(resources.automation_counts(rows, DAY, DAY)) == [
        (DAY, 1, 3, 2, 0, 0, 0, 0, 0, 0), (DAY, 2, 0, 0, 0, 0, 0, 0, 0, 0)]
    assert _rows(resources.seller_vendor_counts(rows, DAY, DAY)) == [(DAY, 1, 2, 1, 2)]
    assert _rows(resources.keyword_counts(rows, DAY, DAY)) == [(DAY, 1, 3, 1)]
    assert _rows(resources.non_free_keyword_counts(rows, DAY, DAY)) == [(DAY, 1, 1, 1)]
    assert _rows(resources.rulebook_counts(rows, DAY, DAY)) == [(DAY, 1, 2)]
    assert _rows(resources.dashboard_counts(rows, DAY, DAY)) == [(DAY, 1, 1)]


def test_existing_counts_start_when_rows_are_created_and_never_fall(spark):
    members = frame(spark, "organization_members", [
        dict(id=n, organization_id=1, user_id=n, joined_at=at) for n, at in enumerate([T(2024, 1, 1), T(2024, 3, 9, 23, 59, 59), None])])
    integrations = frame(spark, "account_integration", [
        dict(id=1, organization_id=1, active_int=1, created_at=T(2024, 3, 9), updated_at=MIDNIGHT)])
    links = frame(spark, "account_integration_profiles", [
        dict(id=n, account_integration_id=1, profile_id=7, status="active", selected_status="active") for n in (1, 2)])
    entities = frame(spark, "ad_entity", [
        dict(id=1, entity_type="campaign", profile_id=7, created_at=T(2024, 1, 1)),
        dict(id=2, entity_type="campaign", profile_id=7, country_code="US", created_at=T(2024, 3, 10, 8)),
        dict(id=3, entity_type="dsp_advertiser", profile_id=7, created_at=T(2024, 3, 11)),
    ])
    empty = frame(spark, "org_resource", [])
    result = existing.resources_existing_daily(members, integrations, links, entities, empty, "2024-03-08", "2024-03-10")
    got = {(r.measure, r.day.day): (r.existing_count, r.snapshot_count) for r in result.collect()}
    assert got == {
        ("org_members", 8): (1, 3), ("org_members", 9): (2, 3), ("org_members", 10): (2, 3),
        ("advertising_integrations", 9): (1, None), ("advertising_integrations", 10): (1, 1),
        ("advertising_accounts", 9): (1, None), ("advertising_accounts", 10): (1, None),
        ("advertising_marketplaces", 9): (0, None), ("advertising_marketplaces", 10): (1, None),
        ("advertising_campaigns", 9): (2, None), ("advertising_campaigns", 10): (4, None),
        **{(name, day): (None, 1) for name in ("dsp_advertising_accounts", "dsp_advertisers") for day in (8, 9, 10)},
    }
