"""Export jobs write one file per period, header-only when empty, and reruns touch only their periods."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from meterwise import jobs
from meterwise.plans import reports


def test_daily_billing_export_files(spark, data_root, tmp_path):
    location = str(data_root / "sf0.01")
    rows = jobs.billing_entity_ad_daily_export(spark, location, "2024-05-06", "2024-05-09", output=str(tmp_path))
    folder = tmp_path / "daily_billing_entity_ad_data"
    names = sorted(p.name for p in folder.iterdir())
    assert names == [f"daily_billing_entity_ad_data_2024-05-0{d}.csv" for d in (6, 7, 8, 9)]
    header = b"billing_entity_id,billing_entity_name,billing_entity_locked,report_date_day,attributed_sales_14_day__sum,cost__sum\r\n"
    # 2024-05-08 is missing from the calendar.
    assert (folder / "daily_billing_entity_ad_data_2024-05-08.csv").read_bytes() == header
    day = (folder / "daily_billing_entity_ad_data_2024-05-07.csv").read_bytes().split(b"\r\n")
    ids = [int(line.split(b",")[0]) for line in day[1:] if line]
    assert ids == sorted(ids) and len(ids) == rows.where("report_date_day = DATE'2024-05-07'").count()


def test_late_refresh_rewrites_only_affected_days(spark, data_root, tmp_path):
    location = str(data_root / "sf0.01")
    jobs.billing_entity_ad_daily_export(spark, location, "2024-05-01", "2024-05-31", output=str(tmp_path))
    folder = tmp_path / "daily_billing_entity_ad_data"
    marker = b"stale\r\n"
    for f in folder.iterdir():
        f.write_bytes(marker)
    refreshed = jobs.billing_entity_ad_late_refresh(spark, location, "2024-05-01", "2024-05-31", cutoff="2024-06-01 00:00:00", output=str(tmp_path))
    affected = {r.report_date_day for r in refreshed.select("report_date_day").distinct().collect()}
    rewritten = {dt.date.fromisoformat(f.stem[-10:]) for f in folder.iterdir() if f.read_bytes() != marker}
    assert affected and affected <= rewritten
    assert len(rewritten) < 31


def test_monthly_usage_files_are_named_by_month_end(spark, data_root, tmp_path):
    jobs.asin_usage_monthly_export(spark, str(data_root / "sf0.001"), "2024-01-15", "2024-03-02", output=str(tmp_path))
    assert sorted(p.name for p in (tmp_path / "monthly").iterdir()) == [
        "results_2024-01-31.csv", "results_2024-02-29.csv", "results_2024-03-31.csv"]


def test_resource_export_has_forty_columns_in_order(spark, data_root, tmp_path):
    jobs.org_resource_daily_export(spark, str(data_root / "sf0.001"), "2024-12-01", "2024-12-02", output=str(tmp_path))
    first = (tmp_path / "daily_org_resource_report" / "daily_org_resource_report_2024-12-01.csv").read_bytes()
    assert first.split(b"\r\n")[0].decode().split(",") == list(reports.ORG_RESOURCE_COLUMNS)


def test_rerun_of_a_range_gives_identical_files(spark, data_root, tmp_path):
    location = str(data_root / "sf0.001")
    jobs.asin_usage_daily_export(spark, location, "2024-05-30", "2024-06-02", output=str(tmp_path))
    first = {p.name: p.read_bytes() for p in tmp_path.glob("results_*.csv")}
    jobs.asin_usage_daily_export(spark, location, "2024-05-31", "2024-06-01", output=str(tmp_path))
    assert {p.name: p.read_bytes() for p in tmp_path.glob("results_*.csv")} == first
    assert len(first) == 4


def test_export_round_trips_dirty_names(spark, data_root, tmp_path):
    import csv

    location = str(data_root / "odd")
    rows = jobs.asin_usage_daily_export(spark, location, "2024-03-01", "2024-03-02", output=str(tmp_path))
    expected = {}
    for r in rows.collect():
        expected.setdefault(r.date.date(), []).append(r)
    for day in (dt.date(2024, 3, 1), dt.date(2024, 3, 2)):
        with open(tmp_path / f"results_{day:%Y-%m-%d}.csv", newline="", encoding="utf-8") as handle:
            parsed = list(csv.reader(handle))
        assert parsed[0] == list(reports.ASIN_USAGE_COLUMNS)
        want = sorted(expected[day], key=lambda r: (not r.has_access_to_segment, r.name is None, r.name or "", r.org_id))

        def text(v):
            if v is None:
                return ""
            if isinstance(v, bool):
                return str(v)
            if isinstance(v, dt.datetime):
                return v.strftime("%Y-%m-%d %H:%M:%S")
            return str(v)

        assert parsed[1:] == [[text(v) for v in r] for r in want]


def test_all_reports_up_to_a_day_list_their_files(spark, data_root, tmp_path):
    listed = jobs.reports_to_today(spark, str(data_root / "sf0.001"), today="2024-01-03", output=str(tmp_path)).collect()
    found = sorted(str(p.relative_to(tmp_path)) for p in tmp_path.rglob("*.csv"))
    assert sorted(r.file for r in listed) == found
    assert {name: sum(r.report == name for r in listed) for name in {r.report for r in listed}} == {
        "asin_usage_daily": 3, "org_resource_daily": 3, "billing_entity_ad_daily": 368, "asin_usage_monthly": 12}
    for r in listed:
        assert (tmp_path / r.file).read_bytes().count(b"\r\n") - 1 == r.rows_written
