"""Reporting periods.

A report covers a range of *periods*. Each period has a start date (the ``period`` column) and a
closed window ``[lo, hi]`` of timestamps without zone:

* ``month`` mode: ``lo`` is the first of the month at midnight, ``hi`` one second before the next
  month starts, so the month's last fractional second (23:59:59.5) lies outside it.
* ``instant`` mode: ``lo = hi =`` the day at midnight.
* ``day`` mode: ``lo`` is the day at midnight, ``hi`` one second before the next midnight.

Periods are a column, so one job computes every period of a backfill. The window is computed by
expressions from ``period`` rather than joined in, and rows are matched to periods by generating
each row's candidate periods (``explode(sequence(...))``) and filtering on the exact window. That
costs one generated row per match, never a nested-loop join of rows against periods.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MODES = ("month", "instant", "day")


def date_lit(value: dt.date) -> Column:
    """A DATE literal."""
    return F.lit(value).cast("date")


def ts_lit(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal (wall-clock time, no zone conversion)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def as_date(value: dt.date | str) -> dt.date:
    """A date from a ``date``, ``datetime`` or ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _month_start(value: dt.date) -> dt.date:
    return value.replace(day=1)


def _add_months(value: dt.date, months: int) -> dt.date:
    index = value.year * 12 + value.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


@dataclass(frozen=True)
class Periods:
    """A contiguous range of reporting periods in one mode.

    ``first`` and ``last`` are the start dates of the first and last period. An empty range
    (start after end) has ``count == 0`` and matches nothing.
    """

    mode: str
    first: dt.date
    last: dt.date

    @classmethod
    def months(cls, start: dt.date | str, end: dt.date | str) -> "Periods":
        """Every calendar month from the month containing ``start`` to the one containing ``end``."""
        return cls("month", _month_start(as_date(start)), _month_start(as_date(end)))

    @classmethod
    def days(cls, start: dt.date | str, end: dt.date | str) -> "Periods":
        """Every day from ``start`` to ``end`` inclusive, each as the instant of its midnight."""
        return cls("instant", as_date(start), as_date(end))

    @classmethod
    def whole_days(cls, start: dt.date | str, end: dt.date | str) -> "Periods":
        """Every day from ``start`` to ``end`` inclusive, each as the window of the whole day."""
        return cls("day", as_date(start), as_date(end))

    @classmethod
    def of(cls, mode: str, start: dt.date | str, end: dt.date | str) -> "Periods":
        if mode == "month":
            return cls.months(start, end)
        if mode == "instant":
            return cls.days(start, end)
        if mode == "day":
            return cls.whole_days(start, end)
        raise ValueError(f"unknown period mode {mode!r}; expected one of {MODES}")

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"unknown period mode {self.mode!r}")

    # -- sizes and bounds known on the driver ---------------------------------------------------
    @property
    def count(self) -> int:
        if self.first > self.last:
            return 0
        if self.mode == "month":
            return (self.last.year - self.first.year) * 12 + self.last.month - self.first.month + 1
        return (self.last - self.first).days + 1

    @property
    def empty(self) -> bool:
        return self.count == 0

    def starts(self) -> list[dt.date]:
        """The period start dates, in order (one per period; the list is as long as the range)."""
        if self.mode == "month":
            return [_add_months(self.first, i) for i in range(self.count)]
        return [self.first + dt.timedelta(days=i) for i in range(self.count)]

    @property
    def first_lo(self) -> dt.datetime:
        return dt.datetime.combine(self.first, dt.time())

    @property
    def last_hi(self) -> dt.datetime:
        if self.mode == "month":
            return dt.datetime.combine(_add_months(self.last, 1), dt.time()) - dt.timedelta(seconds=1)
        midnight = dt.datetime.combine(self.last, dt.time())
        return midnight + dt.timedelta(days=1, seconds=-1) if self.mode == "day" else midnight

    @property
    def step(self) -> Column:
        return F.expr("INTERVAL 1 MONTH") if self.mode == "month" else F.expr("INTERVAL 1 DAY")

    # -- column expressions ---------------------------------------------------------------------
    def lo(self, period: Column | str = "period") -> Column:
        """Window start of ``period``: its midnight."""
        return F.col(period).cast("timestamp_ntz") if isinstance(period, str) else period.cast("timestamp_ntz")

    def hi(self, period: Column | str = "period") -> Column:
        """Window end of ``period``, inclusive."""
        column = F.col(period) if isinstance(period, str) else period
        if self.mode == "month":
            return F.add_months(column, 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")
        if self.mode == "day":
            return F.date_add(column, 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")
        return column.cast("timestamp_ntz")

    def truncate(self, ts: Column) -> Column:
        """Start date of the period a timestamp falls in (month start, or the day)."""
        return F.trunc(ts, "month") if self.mode == "month" else F.to_date(ts)

    def covering(self, from_ts: Column, to_ts: Column | None) -> Column:
        """Array of the range's period starts from the period of ``from_ts`` to that of ``to_ts``.

        ``to_ts`` NULL means open-ended. The array is NULL when the span misses the range, so that
        ``explode`` emits nothing. It is a superset of the periods whose window overlaps the span;
        callers filter on the exact window.
        """
        first, last = date_lit(self.first), date_lit(self.last)
        low = F.greatest(self.truncate(from_ts), first)
        high = last if to_ts is None else F.least(F.coalesce(self.truncate(to_ts), last), last)
        return F.when(low <= high, F.sequence(low, high, self.step))

    # -- periods by number, from 0 for the first of the range ---------------------------------------
    def number(self, period: Column) -> Column:
        """The number of a period, given by its start date; dates outside the range give others."""
        if self.mode == "month":
            return (F.year(period) * 12 + F.month(period) - (self.first.year * 12 + self.first.month)).cast("int")
        return F.datediff(period, date_lit(self.first))

    def start(self, number: Column | str) -> Column:
        """The start date of a period, given by its number."""
        number = F.col(number) if isinstance(number, str) else number
        return F.add_months(date_lit(self.first), number) if self.mode == "month" else F.date_add(date_lit(self.first), number)

    def reached_by(self, ts: Column) -> Column:
        """Number of the first period whose window ends at ``ts`` or later."""
        period = self.truncate(ts)
        return self.number(period) + (ts > self.hi(period)).cast("int")

    def entered_by(self, ts: Column) -> Column:
        """Number of the last period whose window begins before ``ts``."""
        period = self.truncate(ts)
        return self.number(period) - (ts == self.lo(period)).cast("int")

    def over_by(self, ts: Column) -> Column:
        """Number of the last period whose window ends before ``ts``."""
        period = self.truncate(ts)
        return self.number(period) - (ts <= self.hi(period)).cast("int")

    def each(self, first: Column | str = "first", last: Column | str = "last") -> Column:
        """The start dates of the periods from one number to another, one row each."""
        first, last = (F.col(x) if isinstance(x, str) else x for x in (first, last))
        return F.explode(F.transform(F.sequence(first, last), self.start))

    def frame(self, spark: SparkSession) -> DataFrame:
        """The periods as a DataFrame ``(period, lo, hi)``; as many rows as ``count``."""
        spine = month_spine(spark, self.first, self.last) if self.mode == "month" else day_spine(spark, self.first, self.last)
        return spine.select(
            F.col(spine.columns[0]).alias("period"),
            self.lo(spine.columns[0]).alias("lo"),
            self.hi(spine.columns[0]).alias("hi"),
        )


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast if it holds at most ``max_rows`` rows, else leave it to a shuffle join.

    Counting costs one small job; use it for sides whose size the parameters bound in practice
    but the data does not guarantee.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def day_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive as column ``day``; no rows if start > end."""
    first, last = as_date(start), as_date(end)
    n = max((last - first).days + 1, 0)
    return spark.range(n).select(F.date_add(date_lit(first), F.col("id").cast("int")).alias("day"))


def month_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every month touching ``[start, end]``: ``month`` (first day) and ``month_end`` (last day)."""
    first, last = _month_start(as_date(start)), _month_start(as_date(end))
    n = max((last.year - first.year) * 12 + last.month - first.month + 1, 0)
    months = spark.range(n).select(F.add_months(date_lit(first), F.col("id").cast("int")).alias("month"))
    return months.withColumn("month_end", F.last_day("month"))


def period_bounds(spine: DataFrame, mode: str, column: str | None = None) -> DataFrame:
    """Add the closed window ``lo``/``hi`` to a spine of period start dates (see the module doc for the modes)."""
    name = column or spine.columns[0]
    periods = Periods(mode, dt.date.min, dt.date.min)
    return spine.withColumn("lo", periods.lo(name)).withColumn("hi", periods.hi(name))
