"""Forecast product usage, to see in time which organizations will exceed their product cap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.periods import Periods, date_lit
from meterwise.operators.usage import asin_count_changes

#: How much of the past trend a forecast continues. Trends seldom last, so less than all of it.
TREND_SHARE = 0.5


def asin_usage_forecast(segment_version: DataFrame, segment: DataFrame, organization: DataFrame, start, end, ahead: int = 3, trend_share: float = TREND_SHARE) -> DataFrame:
    """Billable products expected in the ``ahead`` months after ``end``, from the months of ``[start, end]``.

    A forecast continues an organization's last count along ``trend_share`` of its linear trend. Months
    without billable products count 0 from the first month with some, but months in which nobody has any
    tell nothing and are left out: one ended version without a product id empties them for all. Returns
    ``month``, ``organization_id``, ``asin_count`` (the last known), ``forecast``, ``asin_cap`` and
    ``over_cap``, null without a cap.
    """
    periods = Periods.months(start, end)
    newest = periods.count - 1
    changes = asin_count_changes(segment_version, segment, organization, periods)
    counted = changes.select("organization_id", F.explode(F.sequence("first", "last")).alias("at"), "asin_count")
    # One value for each month of the range at most.
    series = counted.groupBy("organization_id").agg(F.min("at").alias("begin"), F.map_from_entries(F.collect_list(F.struct("at", "asin_count"))).alias("counts"))
    months = series.select("organization_id", "counts", F.explode(F.sequence("begin", F.lit(newest))).alias("at")).select(
        "organization_id", "at", F.coalesce(F.try_element_at("counts", F.col("at")), F.lit(0)).cast("double").alias("count")
    ).join(F.broadcast(counted.select("at").distinct()), "at", "left_semi")
    fitted = months.groupBy("organization_id").agg(
        F.max(F.struct("at", "count")).alias("last"), F.coalesce(F.regr_slope("count", "at"), F.lit(0.0)).alias("slope")
    )
    caps = organization.select(F.col("id").alias("organization_id"), "asin_cap")
    expected = F.col("last.count") + trend_share * F.col("slope") * (F.col("step") + newest - F.col("last.at"))
    return (
        fitted.join(caps, "organization_id").withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(ahead))))
        .withColumn("forecast", F.round(F.greatest(F.lit(0.0), expected)).cast("bigint"))
        .select(
            F.add_months(date_lit(periods.last), F.col("step")).alias("month"), "organization_id",
            F.col("last.count").cast("bigint").alias("asin_count"), "forecast", "asin_cap", (F.col("forecast") > F.col("asin_cap")).alias("over_cap"),
        )
    )
