"""Comparing the text of old CSV files with typed rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from meterwise.plans.comparison import compare_exports, differing_cells


def test_values_compare_by_type(spark):
    day = dt.datetime(2024, 3, 1)
    new = spark.createDataFrame(
        [(day, 1, "a", True, Decimal("1.50")), (day, 2, None, None, None), (day, 3, " b", False, Decimal("0")), (day, 5, "new", None, None)],
        "day timestamp_ntz, org_id long, name string, flag boolean, amount decimal(12,2)",
    )
    text = "2024-03-01 00:00:00"
    old = spark.createDataFrame(
        [(text, "1", "a", "True", "1.5"), (text, "2", "", None, "0"), (text, "3", "b", "yes?", "0E-8"), (text, "4", "old", None, None)],
        "day string, org_id string, name string, flag string, amount string",
    )
    found = differing_cells(old, new, "day", "org_id").collect()
    assert {row.period for row in found} == {dt.date(2024, 3, 1)}
    assert sorted(tuple(row)[1:] for row in found) == [
        (2, "amount", "changed", "0", None), (3, "flag", "changed", "yes?", "False"), (3, "name", "changed", "b", " b"),
        (4, "", "only_old", None, None), (5, "", "only_new", None, None),
    ]
