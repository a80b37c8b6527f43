"""Approximate counts stay within their stated relative error on every row."""

from __future__ import annotations

from meterwise import jobs


def test_monthly_usage_estimate_within_five_percent(spark, data_root):
    location = str(data_root / "sf0.01")
    exact = {(r.month, r.organization_id): r.asin_count for r in jobs.asin_count_by_month(spark, location).collect()}
    approx = {(r.month, r.organization_id): r.approx_asin_count for r in jobs.asin_count_by_month_approx(spark, location).collect()}
    assert set(approx) == set(exact)
    for key, value in exact.items():
        assert abs(approx[key] - value) <= 0.05 * value, (key, value, approx[key])


def test_tracked_products_estimate_within_three_percent(spark, data_root):
    from pyspark.sql import functions as F

    from meterwise.functions.periods import Periods
    from meterwise.operators import usage
    from meterwise.sources import load_tables

    location = str(data_root / "sf0.01")
    t = load_tables(spark, location, ["segment_version", "segment"])
    live = usage.live_versions(t["segment_version"], t["segment"], Periods.months("2024-01-01", "2024-12-31"))
    exact = {r.period: r.n for r in live.groupBy("period").agg(F.count_distinct("product_id").alias("n")).collect()}
    approx = {r.month: r.approx_products for r in jobs.tracked_products_monthly_approx(spark, location).collect()}
    assert set(approx) == set(exact)
    for month, value in exact.items():
        assert abs(approx[month] - value) <= 0.03 * value, (month, value, approx[month])


def test_an_empty_product_id_counts(spark):
    import datetime as dt

    from fixtures import frame, organizations, segments
    from meterwise.operators import usage

    rows = [dict(version_id=1, segment_id=11, product_id="", created_at=dt.datetime(2024, 1, 1), inactive_at=None, paused_at=None)]
    versions, segment = frame(spark, "segment_version", rows), frame(spark, "segment", segments())
    month = ("2024-02-01", "2024-02-29")
    by_month = usage.asin_count_by_month_approx(versions, segment, frame(spark, "organization", organizations()), *month)
    assert [round(row.approx_asin_count) for row in by_month.collect()] == [1]
    assert [round(row.approx_products) for row in usage.tracked_products_monthly_approx(versions, segment, *month).collect()] == [1]
