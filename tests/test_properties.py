"""Properties of the plans: periods are independent, and plans stay JVM-side without
cartesian products."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fixtures import frame, organizations, segments
from meterwise import jobs
from meterwise.functions.periods import Periods
from meterwise.operators import usage
from meterwise.plans import reports
from meterwise.session import BY_PART_OF_KEY, settings
from meterwise.sources import load_tables


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_one_multi_month_run_equals_single_month_runs(spark, data_root):
    t = load_tables(spark, str(data_root / "sf0.001"), ["segment_version", "segment", "organization"])
    args = (t["segment_version"], t["segment"], t["organization"])
    whole = usage.asin_count_by_month(*args, "2024-04-01", "2024-07-31")
    parts = None
    for month in ("2024-04-01", "2024-05-01", "2024-06-01", "2024-07-01"):
        one = usage.asin_count_by_month(*args, month, month)
        parts = one if parts is None else parts.unionByName(one)
    assert _same(whole, parts)


def test_one_multi_day_run_equals_single_day_runs(spark, data_root):
    t = load_tables(spark, str(data_root / "sf0.001"), ["segment_version", "segment", "organization"])
    args = (t["segment_version"], t["segment"], t["organization"])
    whole = usage.asin_count_as_of(*args, "2024-06-16", "2024-06-19")
    parts = None
    for day in ("2024-06-16", "2024-06-17", "2024-06-18", "2024-06-19"):
        one = usage.asin_count_as_of(*args, day, day)
        parts = one if parts is None else parts.unionByName(one)
    assert _same(whole, parts)


PLAN_QUERIES = ["asin_usage_daily_export", "org_resource_daily_export", "billing_entity_ad_daily", "cross_tenant_exclusions",
                "entity_campaign_days", "orgs_as_of", "fact_restatements", "orphan_references", "daily_vs_monthly_usage_gap"]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plans_have_no_python_or_cartesian_operators(spark, data_root, name):
    location = str(data_root / "sf0.001")
    fn = getattr(jobs, name)
    df = fn(spark, location) if not name.endswith("_export") else getattr(jobs, name.replace("_export", ""), None)
    if df is None:
        from meterwise.plans import reports
        report = {"asin_usage_daily_export": reports.asin_usage_daily, "org_resource_daily_export": reports.org_resource_daily}[name]
        df = report(load_tables(spark, location), "2024-03-01", "2024-03-31")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert operator not in plan, f"{name} plans {operator}"


def test_literal_range_filters_reach_the_scan(spark, data_root):
    df = jobs.billing_entity_ad_daily(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(report_date), GreaterThanOrEqual(report_date," in plan


# -- randomized comparison of the billing rule with a plain set model -------------------------------
def _model(rows, seg, orgs, lo, hi):
    """The usage rule for one window, in plain Python with SQL three-valued NOT IN."""
    v = [r for r in rows if r["segment_id"] in seg and seg[r["segment_id"]]["is_demo"] == 0]
    live = [r for r in v if r["created_at"] <= hi and (r["inactive_at"] is None or r["inactive_at"] > lo)]
    gone = {r["product_id"] for r in v if r["inactive_at"] is not None and lo <= r["inactive_at"] <= hi}
    baseline = set()
    for s in {r["segment_id"] for r in live if seg[r["segment_id"]]["cobalt_segment_id"] is not None}:
        first = min(r["created_at"] for r in live if r["segment_id"] == s)
        baseline |= {r["version_id"] for r in live if r["segment_id"] == s and r["created_at"] == first}

    def not_in(x, s):
        if not s:
            return True
        if x is None or None in s:
            return None if x not in s else False
        return x not in s

    def is_in(x, s):
        value = not_in(x, s)
        return None if value is None else not value

    paused = [r for r in live if r["paused_at"] is not None and r["paused_at"] < lo
              and (r["inactive_at"] is None or r["inactive_at"] > hi) and not_in(r["version_id"], baseline) is True]
    pp, ps = {r["product_id"] for r in paused}, {r["segment_id"] for r in paused}
    counts = {}
    for r in live:
        owner = seg[r["segment_id"]]["organization_id"]
        if owner not in orgs:
            continue
        a, b = is_in(r["product_id"], pp), is_in(r["segment_id"], ps)
        both = False if (a is False or b is False) else (True if (a and b) else None)
        keep = [not_in(r["product_id"], gone), None if both is None else not both, not_in(r["version_id"], baseline)]
        if all(k is True for k in keep):
            counts.setdefault(owner, set())
            if r["product_id"] is not None:
                counts[owner].add(r["product_id"])
    return {o: len(p) for o, p in counts.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_billable_rule_matches_a_set_model(spark, seed):
    rnd = random.Random(seed)
    month = dt.datetime(2024, 3, 1)
    hi = dt.datetime(2024, 3, 31, 23, 59, 59)
    # Boundary instants: window edges, the month's last fraction of a second, ties.
    instants = [dt.datetime(2024, 2, 10), month, dt.datetime(2024, 3, 15), hi, dt.datetime(2024, 3, 31, 23, 59, 59, 500000),
                dt.datetime(2024, 4, 1), dt.datetime(2024, 1, 5)]
    segs = segments()
    seg = {s["id"]: s for s in segs}
    rows = []
    for i in range(60):
        created = rnd.choice(instants)
        rows.append(dict(
            version_id=rnd.randint(1, 25), segment_id=rnd.choice(list(seg) + [77]),
            product_id=rnd.choice(["A", "B", "C", "a", "B ", None] if rnd.random() < 0.1 else ["A", "B", "C", "D", "E"]),
            created_at=created,
            inactive_at=rnd.choice([None, None] + [t for t in instants if t >= created]),
            paused_at=rnd.choice([None, None, dt.datetime(2024, 2, 10), dt.datetime(2024, 3, 5)]),
        ))
    orgs = {o["id"] for o in organizations()}
    sv = frame(spark, "segment_version", rows)
    got = {r.organization_id: r.asin_count for r in usage.asin_counts(
        sv, frame(spark, "segment", segs), frame(spark, "organization", organizations()), Periods.months(month, month)).collect()}
    assert got == _model(rows, seg, orgs, month, hi)


@pytest.mark.parametrize("seed", [4, 5])
def test_instant_and_multi_period_rule_matches_the_set_model(spark, seed):
    rnd = random.Random(seed)
    days = [dt.datetime(2024, 3, d) for d in (9, 10, 11)]
    instants = days + [dt.datetime(2024, 3, 10, 12), dt.datetime(2024, 3, 8, 23, 59, 59), dt.datetime(2024, 2, 1)]
    segs = segments()
    seg = {s["id"]: s for s in segs}
    rows = []
    for _ in range(70):
        created = rnd.choice(instants)
        rows.append(dict(
            version_id=rnd.randint(1, 20), segment_id=rnd.choice(list(seg)),
            product_id=rnd.choice(["A", "B", "C", "D", None] if rnd.random() < 0.08 else ["A", "B", "C", "D"]),
            created_at=created, inactive_at=rnd.choice([None, None] + [t for t in instants if t >= created]),
            paused_at=rnd.choice([None, None, dt.datetime(2024, 3, 9, 6), dt.datetime(2024, 3, 10)]),
        ))
    orgs = {o["id"] for o in organizations()}
    periods = Periods.days("2024-03-09", "2024-03-11")
    counts = usage.asin_counts(frame(spark, "segment_version", rows), frame(spark, "segment", segs),
                               frame(spark, "organization", organizations()), periods)
    got = {(r.day, r.organization_id): r.asin_count for r in counts.collect()}
    want = {}
    for day in days:
        for org, n in _model(rows, seg, orgs, day, day).items():
            want[(day.date(), org)] = n
    assert got == want


def test_one_scan_resource_metrics_equal_the_separate_counts(spark, data_root):
    from meterwise.operators import resources

    org_resource = load_tables(spark, str(data_root / "odd"), ["org_resource"])["org_resource"]
    start, end = "2024-11-01", "2024-12-31"
    parts = [resources.seller_vendor_counts, resources.keyword_counts, resources.non_free_keyword_counts,
             resources.rulebook_counts, resources.dashboard_counts, resources.automation_counts]
    joined = None
    for part in parts:
        frame_ = part(org_resource, start, end)
        joined = frame_ if joined is None else joined.join(frame_, ["day", "organization_id"], "full")
    combined = resources.org_resource_daily_metrics(org_resource, start, end)
    assert _same(combined.select(*joined.columns), joined)


@pytest.mark.parametrize("seed", [6, 7, 8])
def test_daily_count_matches_the_set_model(spark, seed):
    # Mostly products no exclusion reaches; back-to-back and overlapping versions of one product, midnight edges, and a few touched or NULL products.
    rnd = random.Random(seed)
    days = [dt.datetime(2024, 3, d) for d in range(8, 14)]
    instants = days + [dt.datetime(2024, 3, 10, 12), dt.datetime(2024, 3, 8, 23, 59, 59), dt.datetime(2024, 2, 1),
                       dt.datetime(2024, 3, 13, 0, 0, 1), dt.datetime(2024, 4, 2)]
    segs = segments()
    seg = {s["id"]: s for s in segs}
    rows = []
    for _ in range(90):
        created = rnd.choice(instants)
        touched = rnd.random() < 0.15
        rows.append(dict(
            version_id=rnd.randint(1, 40), segment_id=rnd.choice(list(seg)),
            product_id=rnd.choice(["P", "Q", None]) if touched else rnd.choice(["A", "B", "C", "D", "E", "F"]),
            created_at=created, inactive_at=rnd.choice([None, None] + [t for t in instants if t > created]),
            paused_at=rnd.choice([dt.datetime(2024, 3, 9, 6), dt.datetime(2024, 3, 11)]) if touched and rnd.random() < 0.5 else None,
        ))
    if seed == 8:
        # A NULL product deactivated exactly at a midnight empties that day for everyone.
        rows.append(dict(version_id=99, segment_id=11, product_id=None, created_at=dt.datetime(2024, 3, 1),
                         inactive_at=dt.datetime(2024, 3, 12), paused_at=None))
    orgs = {o["id"] for o in organizations()}
    got = {(r.day, r.organization_id): r.asin_count for r in usage.asin_count_as_of(
        frame(spark, "segment_version", rows), frame(spark, "segment", segs), frame(spark, "organization", organizations()),
        "2024-03-08", "2024-03-13").collect()}
    want = {}
    for day in days:
        for org, n in _model(rows, seg, orgs, day, day).items():
            want[(day.date(), org)] = n
    assert got == want


def test_the_resource_snapshot_moves_no_row_per_day(spark, data_root):
    tables = load_tables(spark, str(data_root / "sf0.001"))
    with settings(spark, BY_PART_OF_KEY | {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        df = reports.org_resource_daily(tables, "2024-12-01", "2024-12-31")
        plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    # From the row that lists an organization's days up to the top, nothing is dealt out anew.
    at = next(k for k, line in enumerate(plan) if "Generate explode(CASE" in line)
    above = [line for k, line in enumerate(plan[:at]) if line.index("*" if "*" in line else "E") < plan[at].index("*")]
    assert above and not any("Exchange" in line for line in above)


def test_daily_count_plans_no_python_or_cartesian_operators(spark, data_root):
    t = load_tables(spark, str(data_root / "sf0.001"), ["segment_version", "segment", "organization"])
    df = usage.asin_count_as_of(t["segment_version"], t["segment"], t["organization"], "2024-01-01", "2024-06-30")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert operator not in plan


def test_a_replaced_source_file_counts_at_once(spark, tmp_path):
    def tables(count):
        rows = [dict(version_id=k, segment_id=11, product_id=f"P{k}", created_at=dt.datetime(2024, 3, 1),
                     inactive_at=None, paused_at=None) for k in range(count)]
        for name, part in (("segment_version", rows), ("segment", segments()), ("organization", organizations())):
            frame(spark, name, part).coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")

    def counts():
        t = load_tables(spark, str(tmp_path), ["segment_version", "segment", "organization"])
        return [r.asin_count for r in usage.asin_count_by_month(*t.values(), "2024-03-01", "2024-03-31").collect()]

    tables(1)
    assert counts() == [1]
    tables(3)
    assert counts() == [3]
