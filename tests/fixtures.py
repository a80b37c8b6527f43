"""Small hand-built tables for the worked examples: five organizations, their segments and
versions, integrations, links, campaigns, facts and rates. All names and ids are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from meterwise.schemas import TABLES

D = dt.date
T = dt.datetime


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def organizations() -> list[dict]:
    base = dict(enabled=True, locked=0, created_date=D(2023, 1, 1), asin_cap=10, sov_keyword_cap=5,
                ad_account_cap=1, dashboard_cap=3, user_cap=5)
    return [
        {**base, "id": 1, "name": "Acme", "salesforce_id": "SF1"},
        {**base, "id": 2, "name": "Bolt", "agency_id": 1},
        {**base, "id": 3, "name": "Cove"},
        {**base, "id": 4, "name": "Dune", "locked": 1},
        {**base, "id": 5, "name": "Echo", "agency_id": 99, "enabled": False},
    ]


def grants() -> list[dict]:
    code = "feature_manage_org_segments"
    return [
        {"grantee_kind": "organization", "grantee_id": 2, "permission_id": 7, "codename": code},
        {"grantee_kind": "organization", "grantee_id": 1, "permission_id": 8, "codename": "other"},
        {"grantee_kind": "group", "grantee_id": 3, "permission_id": 7, "codename": code},
    ]


def segments() -> list[dict]:
    rows = [(10, 1, 1, 0, None), (11, 1, 0, 0, None), (12, 1, 1, 1, None), (20, 2, 1, 0, 900), (21, 2, 1, 0, None), (40, 4, 1, 0, None)]
    return [dict(id=i, organization_id=o, enabled=e, is_demo=d, cobalt_segment_id=c) for i, o, e, d, c in rows]


def versions() -> list[dict]:
    jan5, jan10 = T(2024, 1, 5), T(2024, 1, 10)
    rows = [
        (1, 10, "A", jan5, None, None), (2, 11, "B", jan5, None, None), (3, 12, "C", jan5, None, None),
        (4, 10, "D", T(2024, 3, 20), None, None), (5, 10, "E", jan5, None, None),
        (6, 40, "E", jan5, T(2024, 3, 15), None), (7, 10, "F", jan5, None, T(2024, 2, 10)),
        (8, 21, "G", jan5, None, T(2024, 2, 10)), (9, 10, "G", jan5, None, None),
        (10, 20, "F", T(2024, 2, 1), None, None), (11, 20, "H", jan10, None, T(2024, 2, 10)),
        (12, 20, "J", jan10, None, None), (13, 20, "K", T(2023, 12, 1), T(2024, 1, 20), None),
        (14, 11, "A", jan5, None, None), (15, 21, "L", jan5, None, T(2024, 3, 5)),
        (16, 10, "M", T(2024, 3, 31, 23, 59, 59, 500000), None, None),
    ]
    keys = ("version_id", "segment_id", "product_id", "created_at", "inactive_at", "paused_at")
    return [dict(zip(keys, r)) for r in rows]


def integrations(stamp: dt.datetime) -> list[dict]:
    rows = [(100, 1, 1), (105, 1, 1), (101, 2, 1), (102, 3, 1), (103, 4, 0), (104, 5, 1)]
    late = stamp.replace(hour=9, minute=30)
    return [dict(id=i, organization_id=o, active_int=a, updated_at=late if i == 102 else stamp) for i, o, a in rows]


def links(stamp: dt.datetime) -> list[dict]:
    active = [(100, 1), (105, 1), (101, 1), (101, 2), (102, 2), (103, 1), (104, 1)]
    rows = [dict(id=n, account_integration_id=i, profile_id=p, status="active", selected_status="active", updated_at=stamp)
            for n, (i, p) in enumerate(active)]
    rows.append(dict(id=99, account_integration_id=102, profile_id=1, status="active", selected_status="inactive", updated_at=stamp))
    return rows


def ad_entities() -> list[dict]:
    return [
        dict(id=1, entity_type="campaign", profile_id=1, country_code="US"),
        dict(id=2, entity_type="campaign", profile_id=2, country_code="DE"),
        dict(id=3, entity_type="campaign", profile_id=1, country_code="US"),
    ]


def facts(day: dt.date) -> list[dict]:
    rows = [(1, "USD", "100", "10"), (2, "EUR", "50", "20"), (3, "GBP", "999", "99")]
    return [dict(campaign_id=c, ad_group_id=c, report_date=day, currency_code_id=cur,
                 combined_attributed_sales_14_day=Decimal(s), cost=Decimal(k), loaded_at=T(2024, 3, 11))
            for c, cur, s, k in rows]


def rates(day: dt.date) -> list[dict]:
    rows = [("USD", "USD", "1"), ("EUR", "USD", "1.1"), ("EUR", "GBP", "0.8")]
    return [dict(date=day, from_currency_id=f, to_currency_id=t, rate=Decimal(r)) for f, t, r in rows]


def example_tables(spark: SparkSession, day: dt.date = D(2024, 3, 10), calendar_days=None) -> dict[str, DataFrame]:
    stamp = T(day.year, day.month, day.day)
    cal = calendar_days if calendar_days is not None else [day]
    return {
        "organization": frame(spark, "organization", organizations()),
        "organization_members": frame(spark, "organization_members", []),
        "permission_grant": frame(spark, "permission_grant", grants()),
        "segment": frame(spark, "segment", segments()),
        "segment_version": frame(spark, "segment_version", versions()),
        "account_integration": frame(spark, "account_integration", integrations(stamp)),
        "account_integration_profiles": frame(spark, "account_integration_profiles", links(stamp)),
        "ad_entity": frame(spark, "ad_entity", ad_entities()),
        "campaign_fact": frame(spark, "campaign_fact", facts(day)),
        "currency_conversion": frame(spark, "currency_conversion", rates(day)),
        "calendar": frame(spark, "calendar", [dict(date=d) for d in cal]),
        "org_resource": frame(spark, "org_resource", []),
    }
