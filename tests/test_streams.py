"""Streaming jobs equal their batch queries after a stop and restart, without double counting."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterwise import jobs
from meterwise.plans import reports
from meterwise.sources import load_tables, read_table
from meterwise.streaming.billing import billing_entity_ad_stream, latest_sums
from meterwise.streaming.resources import automation_counts_stream
from meterwise.streaming.usage import asin_count_stream


def _split(spark, df, folder: Path, parts: int) -> list[Path]:
    """Write ``df`` in random order as ``parts`` files and return them."""
    df.orderBy(F.rand(7)).repartition(parts).write.parquet(str(folder))
    return sorted(folder.glob("part-*.parquet"))


def _feed(files: list[Path], inbox: Path) -> None:
    inbox.mkdir(exist_ok=True)
    for f in files:
        (inbox / f.name).write_bytes(f.read_bytes())


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_billing_stream_resumes_and_rewrites_changed_days(spark, data_root, tmp_path):
    location = str(data_root / "sf0.001")
    files = _split(spark, read_table(spark, location, "campaign_fact"), tmp_path / "all", 4)
    inbox, state, out = tmp_path / "inbox", str(tmp_path / "state"), str(tmp_path / "out")
    tables = load_tables(spark, location, [n for n in jobs.AD_TABLES if n != "campaign_fact"])
    start, end = jobs.WINDOWS["ad_days"]
    _feed(files[:2], inbox)
    billing_entity_ad_stream(spark, str(inbox), tables, start, end, state, out, max_files_per_trigger=1)
    _feed(files[2:], inbox)
    result = billing_entity_ad_stream(spark, str(inbox), tables, start, end, state, out, max_files_per_trigger=1)
    expected = jobs.billing_entity_ad_daily(spark, location)
    assert _same(result, expected)
    again = billing_entity_ad_stream(spark, str(inbox), tables, start, end, state, out)
    assert _same(again, expected)
    batch_out = tmp_path / "batch"
    jobs.billing_entity_ad_daily_export(spark, location, output=str(batch_out))
    for written in (Path(out) / "daily_billing_entity_ad_data").glob("*.csv"):
        assert written.read_bytes() == (batch_out / "daily_billing_entity_ad_data" / written.name).read_bytes()


def test_billing_stream_reads_only_the_days_it_changes(spark, data_root, tmp_path):
    location, state = str(data_root / "sf0.001"), str(tmp_path / "state")
    facts = read_table(spark, location, "campaign_fact")
    tables = load_tables(spark, location, [n for n in jobs.AD_TABLES if n != "campaign_fact"])
    days = ("2024-05-01", "2024-05-04")
    for number, day in enumerate(("2024-05-01", "2024-05-03", "2024-05-01")):
        facts.where(F.col("report_date") == day).coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        result = billing_entity_ad_stream(spark, str(tmp_path / "inbox"), tables, *days, state, str(tmp_path / "out"))
        assert latest_sums(spark, state)[dt.date.fromisoformat(day)] == number
    twice = facts.where("report_date = '2024-05-01'")
    expected = reports.billing_entity_ad_daily(tables | {"campaign_fact": facts.where("report_date = '2024-05-03'").unionByName(twice).unionByName(twice)}, *days)
    assert _same(result, expected)
    for changed in ((*days, "EUR"), ("2024-05-02", days[1], "USD")):
        with pytest.raises(ValueError, match="was made for"):
            billing_entity_ad_stream(spark, str(tmp_path / "inbox"), tables, *changed[:2], state, str(tmp_path / "out"), changed[2])


def test_usage_stream_counts_fall_and_rise_to_the_batch_result(spark, data_root, tmp_path):
    location = str(data_root / "sf0.001")
    files = _split(spark, read_table(spark, location, "segment_version"), tmp_path / "all", 3)
    inbox, state = tmp_path / "inbox", str(tmp_path / "state")
    t = load_tables(spark, location, ["segment", "organization"])
    start, end = jobs.WINDOWS["months"]
    _feed(files[:1], inbox)
    asin_count_stream(spark, str(inbox), t["segment"], t["organization"], start, end, state, max_files_per_trigger=1)
    _feed(files[1:], inbox)
    result = asin_count_stream(spark, str(inbox), t["segment"], t["organization"], start, end, state, max_files_per_trigger=1)
    assert _same(result, jobs.asin_count_by_month(spark, location))


def test_automation_stream_counts_repeats_once_per_row(spark, data_root, tmp_path):
    location = str(data_root / "odd")
    resources = read_table(spark, location, "org_resource")
    files = _split(spark, resources, tmp_path / "all", 3)
    inbox, state = tmp_path / "inbox", str(tmp_path / "state")
    start, end = jobs.WINDOWS["resource_days"]
    _feed(files[:2], inbox)
    automation_counts_stream(spark, str(inbox), start, end, state, max_files_per_trigger=1)
    _feed(files[2:], inbox)
    result = automation_counts_stream(spark, str(inbox), start, end, state, max_files_per_trigger=1)
    assert _same(result, jobs.automation_counts(spark, location))
    assert _same(automation_counts_stream(spark, str(inbox), start, end, state), result)


def test_a_row_that_ends_before_it_starts_still_deactivates(spark, tmp_path):
    import datetime as dt

    from fixtures import frame, organizations, segments
    from meterwise.operators.usage import asin_count_by_month

    def version(product, start, end):
        return dict(version_id=1, segment_id=11, product_id=product, created_at=start, inactive_at=end, paused_at=None)

    first = [version("A", dt.datetime(2023, 12, 1), None), version("B", dt.datetime(2023, 12, 1), None)]
    last = [version("A", dt.datetime(2025, 3, 5), dt.datetime(2024, 1, 9))]
    segment, organization = frame(spark, "segment", segments()), frame(spark, "organization", organizations())
    for number, rows in enumerate((first, last)):
        (file,) = _split(spark, frame(spark, "segment_version", rows), tmp_path / f"part{number}", 1)
        _feed([file], tmp_path / "inbox")
        got = asin_count_stream(spark, str(tmp_path / "inbox"), segment, organization, "2024-01-01", "2024-02-29", str(tmp_path / "state"))
    want = asin_count_by_month(frame(spark, "segment_version", first + last), segment, organization, "2024-01-01", "2024-02-29")
    assert _same(got, want)
    assert sorted(row.asin_count for row in got.collect()) == [1, 2]
