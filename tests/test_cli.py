"""The pipeline stages a snapshot, exports from it, and refuses to restage into the same folder."""

from __future__ import annotations

import pytest

from meterwise.cli import main
from meterwise.schemas import TABLES


def test_pipeline_stages_then_exports(spark, data_root, tmp_path):
    snapshot, output = tmp_path / "snapshot", tmp_path / "exports"
    args = ["pipeline", "--source", str(data_root / "sf0.001"), "--snapshot", str(snapshot), "--output", str(output),
            "--start", "2024-06-29", "--end", "2024-07-01"]
    assert main(args) == 0
    assert sorted(p.name for p in snapshot.iterdir()) == sorted(TABLES)
    assert sorted(p.name for p in output.glob("results_*.csv")) == [
        "results_2024-06-29.csv", "results_2024-06-30.csv", "results_2024-07-01.csv"]
    assert sorted(p.name for p in (output / "monthly").iterdir()) == ["results_2024-06-30.csv", "results_2024-07-31.csv"]
    assert len(list((output / "daily_billing_entity_ad_data").iterdir())) == 3
    assert len(list((output / "daily_org_resource_report").iterdir())) == 3
    with pytest.raises(Exception):
        main(args)


def test_single_job_writes_parquet(spark, data_root, tmp_path):
    target = tmp_path / "counts"
    assert main(["job", "member_counts", "--location", str(data_root / "sf0.001"), "--write", str(target)]) == 0
    assert spark.read.parquet(str(target)).count() > 0
