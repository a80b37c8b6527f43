"""The source warehouse's own tables become report tables."""

from __future__ import annotations

import datetime as dt

import pytest

from meterwise.sources import SchemaMismatch
from meterwise.sources.layout import report_tables, source_schemas, stage_source_layout

T = dt.datetime(2024, 3, 1)


def _source(spark, **rows):
    return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in source_schemas().items()}


def test_rows_find_their_facts(spark, tmp_path):
    source = _source(
        spark,
        auth_permission=[(7, "feature_manage_org_segments")],
        organization_permissions=[(1, 7, T), (1, 7, T), (2, 9, None)],
        organizationgroup_permissions=[(1, 7, T)],
        profile=[(5, "US"), (5, "US")],
        campaign=[(10, 5, "sp", "Spring", "enabled", T), (11, None, None, None, None, None)],
        dsp_advertiser=[(10, 6, "Adv", None, T)],
        sov_keyword=[(3, "shoes", False)],
        sov_keyword_subscription=[(1, 1, 3, "enabled", T, dt.date(2024, 3, 1)), (2, 1, 4, None, None, None)],
    )
    assert len(source) == 22
    tables = report_tables(source)
    grants = sorted(tuple(r)[:4] for r in tables["permission_grant"].collect())
    name = "feature_manage_org_segments"
    assert grants == [("group", 1, 7, name), ("organization", 1, 7, name), ("organization", 1, 7, name), ("organization", 2, 9, None)]
    assert sorted((r.entity_type, r.id, r.country_code) for r in tables["ad_entity"].collect()) == [
        ("campaign", 10, "US"), ("campaign", 11, None), ("dsp_advertiser", 10, None)]
    assert sorted((r.resource_id, r.keyword_text, r.downstream_managed) for r in tables["org_resource"].collect()) == [
        (1, "shoes", False), (2, None, None)]
    staged = {r.table_name: (r.source_tables, r.rows_written) for r in stage_source_layout(spark, source, str(tmp_path / "out")).collect()}
    assert len(staged) == 12 and staged["org_resource"] == (7, 2) and staged["permission_grant"] == (3, 4) and staged["calendar"] == (1, 0)


def test_missing_tables_and_columns_fail(spark):
    source = _source(spark)
    with pytest.raises(SchemaMismatch, match="rulebook"):
        report_tables({name: table for name, table in source.items() if name != "rulebook"})
    with pytest.raises(SchemaMismatch, match="codename"):
        report_tables(source | {"auth_permission": source["auth_permission"].drop("codename")})
