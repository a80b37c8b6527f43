"""Forecast usage: known trends, and accuracy on months held out."""

from __future__ import annotations

import datetime as dt

from fixtures import frame

from meterwise import jobs
from meterwise.operators.forecast import asin_usage_forecast


def test_trends_are_continued(spark):
    def version(number, segment, created, ended=None):
        return dict(version_id=number, segment_id=segment, product_id=f"P{number}", created_at=created, inactive_at=ended)

    # Made-up tenants: 1 adds five products a month, 2 keeps seven, 3 lost all in May, 4 began in the last month.
    versions = [version(100 * m + i, 1, dt.datetime(2024, m, 2)) for m in range(1, 13) for i in range(5)]
    versions += [version(5000 + i, 2, dt.datetime(2023, 5, 1)) for i in range(7)]
    versions += [version(6000 + i, 3, dt.datetime(2023, 5, 1), dt.datetime(2024, 5, 9)) for i in range(4)]
    versions += [version(7000, 4, dt.datetime(2024, 12, 5))]
    segments = frame(spark, "segment", [dict(id=i, organization_id=i, enabled=1, is_demo=0) for i in range(1, 5)])
    caps = {1: 64, 2: 6, 3: None, 4: 1}
    organization = frame(spark, "organization", [dict(id=i, name=str(i), asin_cap=cap) for i, cap in caps.items()])
    found = asin_usage_forecast(frame(spark, "segment_version", versions), segments, organization, "2024-01-01", "2024-12-31", ahead=2)
    jan, feb = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[1], r[0])) == [
        (jan, 1, 60, 63, 64, False), (feb, 1, 60, 65, 64, True),
        (jan, 2, 7, 7, 6, True), (feb, 2, 7, 7, 6, True),
        (jan, 3, 0, 0, None, None), (feb, 3, 0, 0, None, None),
        (jan, 4, 1, 1, 1, False), (feb, 4, 1, 1, 1, False),
    ]


def test_error_on_held_out_months_is_near_that_of_the_last_count_or_below(spark, data_root):
    location = str(data_root / "sf0.01")
    actual = {(r.month, r.organization_id): r.asin_count for r in jobs.asin_count_by_month(spark, location, "2024-07-01", "2024-09-30").collect()}
    found = jobs.asin_usage_forecast(spark, location, "2023-07-01", "2024-06-30").collect()
    assert found
    missed = sum(abs(r.forecast - actual.get((r.month, r.organization_id), 0)) for r in found)
    unchanged = sum(abs(r.asin_count - actual.get((r.month, r.organization_id), 0)) for r in found)
    print("missed", missed, "by the last count", unchanged)
    assert missed <= 1.05 * unchanged
