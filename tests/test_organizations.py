"""Groups of linked organizations and the upkeep of their history, against plain versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from meterwise import jobs
from meterwise.functions.groups import linked_groups
from oracle import normalized


def test_groups_of_long_chains_and_hubs(spark):
    rng = random.Random(5)
    names = list(range(400))
    rng.shuffle(names)
    links = list(zip(names[:150], names[1:151]))  # a chain in no order
    links += [(names[200], other) for other in names[201:260]] + [(names[300], names[300])]
    links += [(rng.choice(names[301:]), rng.choice(names[301:])) for _ in range(60)]
    root = {name: name for name in names}
    for _ in names:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    linked = {name for a, b in links if a != b for name in (a, b)}
    found = linked_groups(spark.createDataFrame(links + links[:20], "a long, b long"), "a", "b").collect()
    assert sorted(map(tuple, found)) == sorted((name, root[name]) for name in linked)
    assert linked_groups(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_history_is_kept_from_run_to_run(spark, data_root, tmp_path):
    location = str(data_root / "odd")
    day = dt.date(2024, 6, 1)  # rows after this day stay as they are
    first = jobs.organization_history_update(spark, location, day, output=str(tmp_path / "first"))
    again = jobs.organization_history_update(spark, location, day, history=str(tmp_path / "first"), output=str(tmp_path / "again"))
    assert normalized(first.collect()) == normalized(again.collect())
    keys = [(row.organization_id, row.valid_from) for row in first.collect()]
    assert len(keys) == len(set(keys))
    with pytest.raises(Exception, match="already exists"):
        jobs.organization_history_update(spark, location, day, output=str(tmp_path / "first"))
