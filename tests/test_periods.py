import datetime as dt

from pyspark.sql import functions as F

from meterwise.functions.periods import Periods, day_spine, month_spine, period_bounds


def test_day_spine_inclusive_and_empty(spark):
    assert [r.day for r in day_spine(spark, "2024-02-28", "2024-03-01").collect()] == [
        dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    assert day_spine(spark, "2024-03-02", "2024-03-01").count() == 0


def test_month_spine_first_and_last_days(spark):
    rows = month_spine(spark, "2023-12-15", "2024-02-01").collect()
    assert [(r.month, r.month_end) for r in rows] == [
        (dt.date(2023, 12, 1), dt.date(2023, 12, 31)), (dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
        (dt.date(2024, 2, 1), dt.date(2024, 2, 29))]


def test_bounds_by_mode(spark):
    spine = month_spine(spark, "2024-02-01", "2024-02-01").select("month")
    row = period_bounds(spine, "month").collect()[0]
    assert row.lo == dt.datetime(2024, 2, 1) and row.hi == dt.datetime(2024, 2, 29, 23, 59, 59)
    row = period_bounds(day_spine(spark, "2024-02-01", "2024-02-01"), "instant").collect()[0]
    assert row.lo == row.hi == dt.datetime(2024, 2, 1)


def test_covering_is_a_superset_of_overlapping_periods(spark):
    periods = Periods.months("2024-01-01", "2024-06-30")
    df = spark.createDataFrame([(dt.datetime(2023, 11, 5), dt.datetime(2024, 2, 1)), (dt.datetime(2024, 5, 31, 23, 59, 59, 900000), None),
                                (dt.datetime(2024, 8, 1), None)], "c timestamp_ntz, i timestamp_ntz")
    rows = df.select(periods.covering(F.col("c"), F.col("i")).alias("m")).collect()
    assert [r.m for r in rows] == [[dt.date(2024, 1, 1), dt.date(2024, 2, 1)], [dt.date(2024, 5, 1), dt.date(2024, 6, 1)], None]
    assert periods.count == 6 and Periods.days("2024-01-02", "2024-01-01").count == 0
