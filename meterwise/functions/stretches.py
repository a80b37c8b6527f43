"""Stretches of consecutive reporting periods.

A stretch is two numbers, ``first`` and ``last``: the periods of a range count from 0. What holds for a
while is one row with its stretch, however many periods that is, and rows are multiplied only where a
result lists periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCHES = "array<struct<first: int, last: int>>"

#: Periods that one number of :func:`bits` holds.
WORD = 62


def none() -> Column:
    """An empty list of stretches."""
    return F.array().cast(STRETCHES)


def literal(found: Sequence[tuple[int, int]]) -> Column:
    """A list of stretches known to the driver; given in order, those that follow on each other are joined."""
    joined: list[list[int]] = []
    for first, last in found:
        if joined and joined[-1][1] + 1 == first:
            joined[-1][1] = last
        else:
            joined.append([first, last])
    return F.array(*[F.struct(F.lit(first).alias("first"), F.lit(last).alias("last")) for first, last in joined]).cast(STRETCHES)


def largest_before(rows: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """Rows with ``before``: the largest ``value`` among rows of the same keys with a smaller ``order``.

    ``order`` is a timestamp, unique within the keys. Days are summed up first, so that the rows of
    one key spread over as many tasks as they have days.
    """
    keys = list(keys)
    dated = rows.withColumn("_day", F.to_date(order))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(*keys, "_day").agg(F.max(value).alias("_most")).select(*keys, "_day", F.max("_most").over(earlier).alias("_days"))
    same_day = Window.partitionBy(*keys, "_day").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return dated.join(days, [*keys, "_day"]).withColumn("before", F.greatest(F.max(value).over(same_day), "_days")).drop("_day", "_days")


def disjoint(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What the stretches of each key cover together, in stretches that don't overlap.

    Of stretches that begin together only the longest matters. That leaves at most one for each
    period and key, however many rows a key has.
    """
    longest = rows.groupBy(*keys, "first").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy(*keys).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    rest = longest.select(*keys, F.greatest("first", F.max("last").over(earlier) + 1).alias("first"), "last")
    return rest.where("first <= last")


def listed(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One row per key, with its disjoint stretches in order as the list ``name``."""
    return disjoint(rows, keys).groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias(name))


def common(some: Column, others: Column) -> Column:
    """The parts that two lists of stretches share."""
    return F.flatten(F.transform(some, lambda a: F.transform(
        F.filter(others, lambda b: (b["first"] <= a["last"]) & (b["last"] >= a["first"])),
        lambda b: F.struct(F.greatest(a["first"], b["first"]).alias("first"), F.least(a["last"], b["last"]).alias("last")),
    )))


def remaining(stretch: Column, cuts: Column) -> Column:
    """The parts of a stretch outside all cuts. These may overlap and stand in any order."""
    def piece(first: Column, last: Column) -> Column:
        return F.when(first <= last, F.array(F.struct(first.alias("first"), last.alias("last")))).otherwise(none())

    def cut_off(state: Column, cut: Column) -> Column:
        kept = piece(state["next"], F.least(cut["first"] - 1, stretch["last"]))
        return F.struct(F.greatest(state["next"], cut["last"] + 1).alias("next"), F.concat(state["kept"], kept).alias("kept"))

    start = F.struct(stretch["first"].alias("next"), none().alias("kept"))
    return F.aggregate(F.sort_array(cuts), start, cut_off, lambda state: F.concat(state["kept"], piece(state["next"], stretch["last"])))


def bits(found: Column, word: int) -> Column:
    """Those of the ``word``-th :data:`WORD` periods that a list of stretches covers, as one bit each.

    Lists of many rows then combine into one number per key (``bit_or``), without a row per period.
    """
    def add(covered: Column, stretch: Column) -> Column:
        low = F.greatest(stretch["first"] - word * WORD, F.lit(0))
        end = F.least(stretch["last"] - word * WORD + 1, F.lit(WORD))
        one = F.lit(1).cast("bigint")
        # A shift by a column is only offered as an SQL function.
        run = F.call_function("shiftleft", one, end) - F.call_function("shiftleft", one, low)
        return F.when(low < end, covered.bitwiseOR(run)).otherwise(covered)

    return F.aggregate(found, F.lit(0).cast("bigint"), add)


def running_counts(rows: DataFrame, keys: Sequence[str], item: str, name: str) -> DataFrame:
    """How many different items each key has over time: one row per stretch in which that stays the same.

    Each item adds one where it begins and takes one away after it ends. Null items aren't counted,
    but a key that has nothing else is listed with 0.
    """
    begins = F.struct(F.col("first").alias("at"), F.lit(1).alias("change"))
    ends = F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("change"))
    changes = disjoint(rows, [*keys, item]).select(*keys, F.col(item).isNotNull().alias("_counts"), F.inline(F.array(begins, ends)))
    steps = changes.groupBy(*keys, "at").agg(F.sum("change").alias("_any"), F.sum(F.when(F.col("_counts"), F.col("change")).otherwise(0)).alias("_items"))
    order = Window.partitionBy(*keys).orderBy("at")
    counts = steps.where("_any != 0 or _items != 0").select(
        *keys, F.col("at").alias("first"), (F.lead("at").over(order) - 1).alias("last"),
        F.sum("_any").over(order).alias("_any"), F.sum("_items").over(order).alias(name),
    )
    return counts.where("_any > 0").drop("_any")
