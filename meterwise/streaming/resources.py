"""Maintain daily enabled-automation counts while organization resource rows stream in.

Counts are additive (repeated rows count each time), so this is a stateful streaming aggregate:
Spark keeps the running counts per (day, organization) in its checkpointed state store and
emits the changed groups in ``update`` mode. Each batch stores its emitted rows under its batch
id; the current value of a group is its row from the latest batch. No watermark is set, since
no row may be dropped for lateness; the date range bounds the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.operators import resources
from meterwise.schemas import ORG_RESOURCE
from meterwise.streaming.common import batch_path, file_stream, read_batches, run_to_end

COUNT_COLUMNS = ("enabled_automations", *[f"enabled_{c}_automations" for c in resources.CAPABILITIES])
COUNT_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("organization_id", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
)


def current_counts(spark: SparkSession, state: str) -> DataFrame:
    """Each (day, organization)'s counts as last emitted."""
    rows = read_batches(spark, f"{state}/counts", COUNT_SCHEMA)
    # The latest emission per group, as a partial aggregate rather than a per-group window.
    values = F.struct(*[F.col(c) for c in COUNT_COLUMNS])
    latest = rows.groupBy("day", "organization_id").agg(F.max_by(values, F.col("batch_id")).alias("_v"))
    return latest.select("day", "organization_id", *[F.col(f"_v.{c}").alias(c) for c in COUNT_COLUMNS])


def automation_counts_stream(
    spark: SparkSession,
    resources_path: str,
    start,
    end,
    state: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume the resource stream at ``resources_path`` until caught up; returns current counts."""
    stream = file_stream(spark, resources_path, ORG_RESOURCE, "org_resource", max_files_per_trigger)
    counts = resources.automation_counts(stream, start, end)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.select(*COUNT_SCHEMA.names).write.mode("overwrite").parquet(batch_path(f"{state}/counts", batch_id))

    query = (
        counts.writeStream.outputMode("update").foreachBatch(process)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return current_counts(spark, state)
