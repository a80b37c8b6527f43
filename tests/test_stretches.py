"""Stretches of periods against plain sets of period numbers."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from meterwise import jobs
from meterwise.functions import stretches


def _periods(found):
    return {n for first, last in found or [] for n in range(first, last + 1)}


def _random_stretch(rng, size=12):
    first = rng.randrange(size)
    return first, rng.randrange(first, size)


@pytest.mark.parametrize("seed", [1, 2])
def test_cutting_and_sharing(spark, seed):
    rng = random.Random(seed)
    rows = [(_random_stretch(rng), [_random_stretch(rng) for _ in range(rng.randrange(5))]) for _ in range(300)]
    kind = "stretch struct<first: int, last: int>, cuts array<struct<first: int, last: int>>"
    got = spark.createDataFrame(rows, kind).select(
        "*", stretches.remaining(F.col("stretch"), F.col("cuts")).alias("left"),
        stretches.common(F.array("stretch"), F.col("cuts")).alias("both"),
    )
    for row in got.collect():
        own = _periods([row.stretch])
        assert _periods(row.left) == own - _periods(row.cuts)
        assert _periods(row.both) == own & _periods(row.cuts)
        assert sum(last - first + 1 for first, last in row.left) == len(_periods(row.left))


@pytest.mark.parametrize("seed", [3, 4])
def test_counting_over_time(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.randrange(4), rng.choice(["a", "b", "c", None]), *_random_stretch(rng)) for _ in range(rng.choice([12, 60]))]
    frame = spark.createDataFrame(rows, "owner int, item string, first int, last int")
    got = {}
    for row in stretches.running_counts(frame, ["owner"], "item", "n").collect():
        for period in range(row.first, row.last + 1):
            assert (row.owner, period) not in got
            got[row.owner, period] = row.n
    held = {}
    for owner, item, first, last in rows:
        for period in range(first, last + 1):
            held.setdefault((owner, period), set()).add(item)
    assert got == {key: len(items - {None}) for key, items in held.items()}


def test_largest_earlier_value(spark):
    rng = random.Random(5)
    rows = {(rng.randrange(3), f"2024-03-0{rng.randrange(1, 6)} 0{rng.randrange(9)}:00:00"): rng.randrange(20) for _ in range(80)}
    frame = spark.createDataFrame([(*key, value) for key, value in rows.items()], "owner int, at string, value int")
    found = stretches.largest_before(frame.withColumn("at", F.col("at").cast("timestamp_ntz")), ["owner"], "at", "value")
    for row in found.collect():
        at = row["at"].isoformat(sep=" ")
        assert row.before == max((v for (owner, t), v in rows.items() if owner == row.owner and t < at), default=None)


def test_literal_joins_neighbours(spark):
    found = spark.range(1).select(stretches.literal([(0, 1), (2, 2), (5, 5)]).alias("s")).first().s
    assert [tuple(x) for x in found] == [(0, 2), (5, 5)]


def test_bits_of_periods_over_several_numbers(spark):
    found = [(0, 2), (2, 3), (60, 63), (124, 130)]
    row = spark.range(1).select(*[stretches.bits(stretches.literal(found), word).alias(f"w{word}") for word in range(3)]).first()
    covered = {word * stretches.WORD + bit for word, bits in enumerate(row) for bit in range(64) if bits >> bit & 1}
    assert covered == {n for first, last in found for n in range(first, last + 1)}


def test_unbilled_products_of_many_years(spark, data_root):
    location = str(data_root / "sf0.001")
    long = jobs.unbilled_products_by_month(spark, location, "2018-01-01", "2024-12-31")
    plan = long._jdf.queryExecution().executedPlan().toString()
    # Products are listed by month last, so no aggregate holds a row per month.
    assert 0 < plan.index("Generate") < plan.index("Aggregate")
    short = jobs.unbilled_products_by_month(spark, location, "2024-01-01", "2024-12-31")
    rows = sorted(map(tuple, short.collect()))
    assert rows and rows == sorted(map(tuple, long.where("month >= DATE'2024-01-01'").collect()))
