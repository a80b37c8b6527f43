"""Reports with the organizations' values of each period: hand-written states, and plain reports without history."""

from __future__ import annotations

import datetime as dt

from fixtures import example_tables
from pyspark.sql import functions as F

from meterwise.operators.organizations import billed_states, organization_states
from meterwise.plans import reports
from meterwise.plans.dated import reports_backfill_dated, usage_rows
from meterwise.schemas import ORGANIZATION_HISTORY, TABLES
from meterwise.sources import load_tables

D = dt.date


def _history(spark, rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in ORGANIZATION_HISTORY.fields) for row in rows], ORGANIZATION_HISTORY)


def _made_up_history(spark):
    """Bolt (2) leaves its agency Acme (1) on the 11th; Acme is locked from the 12th; 77 was deleted since."""
    base = dict(enabled=True, locked=0, asin_cap=10, sov_keyword_cap=5, ad_account_cap=1, dashboard_cap=3, user_cap=5)
    return _history(spark, [
        {**base, "organization_id": 2, "valid_from": D(2024, 3, 11), "asin_cap": None},
        {**base, "organization_id": 2, "valid_from": D(2024, 3, 11), "asin_cap": None},
        {**base, "organization_id": 2, "valid_from": D(2024, 4, 1), "agency_id": 1},
        {**base, "organization_id": 1, "valid_from": D(2024, 3, 12), "locked": 1},
        {**base, "organization_id": 77, "valid_from": D(2024, 3, 1)},
    ])


def test_states_of_each_day(spark):
    organization = example_tables(spark)["organization"]
    states = organization_states(organization, _made_up_history(spark), D(2024, 3, 10), D(2024, 3, 13))
    found = {(r.organization_id, r.first, r.last): (r.agency_id, r.locked, r.asin_cap) for r in states.where("organization_id < 3 or organization_id = 77").collect()}
    assert found == {
        (1, D(2024, 3, 10), D(2024, 3, 11)): (None, 0, 10), (1, D(2024, 3, 12), D(2024, 3, 13)): (None, 1, 10),
        (2, D(2024, 3, 10), D(2024, 3, 10)): (1, 0, 10), (2, D(2024, 3, 11), D(2024, 3, 13)): (None, 0, None),
    }
    billed = billed_states(states).where("organization_id in (1, 5)").select("organization_id", "first", "last", "billing_entity_locked")
    # Echo (5) names an agency that doesn't exist.
    assert sorted(map(tuple, billed.collect())) == [(1, D(2024, 3, 10), D(2024, 3, 11), 0), (1, D(2024, 3, 12), D(2024, 3, 13), 1)]


def test_bills_follow_the_agency_of_the_day(spark, tmp_path):
    days = [D(2024, 3, d) for d in (10, 11)]
    tables = example_tables(spark, days[0], days)
    for name, column in (("campaign_fact", "report_date"), ("currency_conversion", "date")):
        tables[name] = tables[name].unionByName(tables[name].withColumn(column, F.date_add(column, 1)))
    plain = reports.billing_entity_ad_daily(tables, *days).groupBy("report_date_day").count().collect()
    found = reports_backfill_dated(tables, _made_up_history(spark), *days, str(tmp_path))
    rows = {(r.report, r.period): (r.rows_written, r.rows_changed, r.rows_dropped) for r in found.collect()}
    assert len(rows) == 7
    assert rows["billing_entity_ad_daily", days[0]] == (dict(map(tuple, plain))[days[0]], 0, 0)
    # On the 11th Bolt gets a bill of its own, and Acme's loses Bolt's campaign in Germany.
    assert rows["billing_entity_ad_daily", days[1]] == (3, 2, 1)
    # At the end of March Acme is locked and Bolt has neither agency nor cap.
    assert rows["asin_usage_monthly", D(2024, 3, 1)] == (2, 1, 2)
    assert rows["org_resource_daily", days[1]][1:] == (1, 1)
    text = (tmp_path / "as_dated/daily_billing_entity_ad_data/daily_billing_entity_ad_data_2024-03-11.csv").read_text()
    assert len(text.splitlines()) == 4 and "\n2,Bolt,0,2024-03-11," in text


def test_rows_of_many_days_are_not_broadcast(spark, tmp_path):
    # Each organization's row repeats daily, so the stored table looks small enough to broadcast.
    tables = example_tables(spark)
    reports.asin_usage_daily(tables, D(2024, 1, 1), D(2024, 3, 31)).write.parquet(str(tmp_path / "daily"))
    states = organization_states(tables["organization"], _made_up_history(spark), D(2024, 1, 1), D(2024, 3, 31))
    rows = usage_rows(spark.read.parquet(str(tmp_path / "daily")), states, F.to_date("date"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_without_history_nothing_changes(spark, data_root, tmp_path):
    tables = load_tables(spark, str(data_root / "odd"), TABLES)
    start, end = D(2024, 5, 30), D(2024, 6, 1)
    found = reports_backfill_dated(tables, _history(spark, []), start, end, str(tmp_path)).collect()
    assert len(found) == 11 and all(r.rows_changed == r.rows_dropped == 0 for r in found)
    for name in ("asin_usage_daily", "asin_usage_monthly", "billing_entity_ad_daily", "org_resource_daily"):
        plain = getattr(reports, name)(tables, start, end)
        assert sum(r.rows_written for r in found if r.report == name) == plain.count()
