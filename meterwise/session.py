"""Session settings and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Lets a join on organization and day use rows that are dealt out by organization alone.
BY_PART_OF_KEY = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

#: Settings every job expects: UTC wall clock, adaptive execution with skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    **BY_PART_OF_KEY,
}


#: Target size of one shuffle or scan partition.
PARTITION_BYTES = 128 * 1024 * 1024


def scale_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings sized to the input: enough shuffle partitions that each holds about
    :data:`PARTITION_BYTES` at the widest stage (adaptive execution coalesces the rest), file
    splits of the same size, and skew splitting for partitions five times the median.

    For 100 TB on 1000 executors of 8 cores this gives about 800,000 initial shuffle partitions,
    coalesced at run time to the sizes actually produced.
    """
    partitions = max(3 * total_cores, -(-input_bytes // PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * PARTITION_BYTES),
    }


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session (all are runtime SQL settings)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Run what is inside with other runtime settings, and restore those before."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output: ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint folder when one was set programmatically, and for a
    local-mode session to a fresh folder of this machine. Otherwise raises when neither is set,
    since a machine-local folder is not visible to other executors.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and spark.sparkContext.master.startswith("local"):
        # A local-mode session runs every task in this one process, so a folder of this
        # machine is shared by all of them.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meterwise-"))
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return configured.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared folder; return the stored table."""
    path = run_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
