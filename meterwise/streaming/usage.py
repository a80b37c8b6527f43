"""Maintain monthly billable product counts while segment version rows stream in.

Counts may fall as well as rise, because a later deactivation, pause or earlier baseline removes
products across tenants, so they are not additive. Each batch stores its raw rows under its batch
id, finds the months its rows can affect (from the month a row starts to the month it ends), and
recomputes those months in full over the whole stored history. The result for a month is the
one written by the latest batch that recomputed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.functions.periods import Periods
from meterwise.operators import usage
from meterwise.schemas import SEGMENT_VERSION
from meterwise.streaming.common import batch_path, file_stream, keep_parameters, read_batches, run_to_end

COUNT_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("organization_id", T.LongType()),
    T.StructField("asin_count", T.LongType()),
])
COVER_SCHEMA = T.StructType([T.StructField("month", T.DateType())])


def current_counts(spark: SparkSession, state: str) -> DataFrame:
    """Per month, the counts of the latest batch that recomputed it."""
    covers = read_batches(spark, f"{state}/covers", COVER_SCHEMA)
    latest = covers.groupBy("month").agg(F.max("batch_id").alias("batch_id"))
    counts = read_batches(spark, f"{state}/counts", COUNT_SCHEMA)
    return counts.join(latest, ["month", "batch_id"], "left_semi").select("month", "organization_id", "asin_count")


def asin_count_stream(
    spark: SparkSession,
    versions_path: str,
    segment: DataFrame,
    organization: DataFrame,
    start,
    end,
    state: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume the version stream at ``versions_path`` until caught up; returns the current counts."""
    periods = Periods.months(start, end)
    keep_parameters(spark, state, start=periods.first, end=periods.last)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.write.mode("overwrite").parquet(batch_path(f"{state}/history", batch_id))
        stored = session.read.parquet(batch_path(f"{state}/history", batch_id))
        # A row deactivates its product in the month it ends, even if it ends before it starts.
        spans = stored.select("created_at", "inactive_at").unionByName(
            stored.where("inactive_at is not null").select(F.col("inactive_at").alias("created_at"), "inactive_at")
        )
        touched = spans.select(F.explode(periods.covering(F.col("created_at"), F.col("inactive_at"))).alias("month")).distinct()
        # At most the range's months reach the driver.
        months = sorted(r.month for r in touched.collect())
        if not months:
            return
        history = read_batches(session, f"{state}/history", SEGMENT_VERSION).drop("batch_id")
        counts = usage.asin_count_by_month(history, segment, organization, months[0], months[-1]).where(F.col("month").isin(months))
        counts.write.mode("overwrite").parquet(batch_path(f"{state}/counts", batch_id))
        session.createDataFrame([(m,) for m in months], COVER_SCHEMA).write.mode("overwrite").parquet(batch_path(f"{state}/covers", batch_id))

    stream = file_stream(spark, versions_path, SEGMENT_VERSION, "segment_version", max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return current_counts(spark, state)
