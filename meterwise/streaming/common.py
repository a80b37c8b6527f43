"""Shared pieces of the streaming jobs: the file source and the per-batch folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterwise.sources.warehouse import conform


def file_stream(spark: SparkSession, path: str, schema: T.StructType, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder, a file or a glob), with the declared schema."""
    reader = spark.readStream.schema(schema)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target) and fs.getFileStatus(target).isFile():
        # A single file: stream its folder, restricted to that file name.
        reader = reader.option("pathGlobFilter", target.getName())
        path = target.getParent().toString()
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(path), schema, name)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All committed batch contributions under ``root`` (empty when none was written yet)."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(root)


def keep_parameters(spark: SparkSession, state: str, **parameters: object) -> None:
    """Note what a stream's stored state was made for, or fail if that was something else.

    Stored figures hold for one range and currency, so a stream can't go on with others.
    """
    given = {name: str(value) for name, value in parameters.items()}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{state}/parameters/_SUCCESS")
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        kept = {row.name: row.value for row in spark.read.schema("name string, value string").parquet(f"{state}/parameters").collect()}
        changed = [f"{name} {kept.get(name)}, not {value}" for name, value in given.items() if kept.get(name) != value]
        if changed:
            raise ValueError(f"the stream's state in {state} was made for {', '.join(changed)}; use a new state folder")
        return
    spark.createDataFrame(list(given.items()), "name string, value string").coalesce(1).write.mode("overwrite").parquet(f"{state}/parameters")


def last_batch(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The latest batch with a finished folder under ``root``, or the latest one before another."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(context._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    numbers = [int(status.getPath().getName().partition("=")[2]) for status in fs.listStatus(path) if "batch_id=" in status.getPath().getName()]
    finished = (n for n in sorted(numbers, reverse=True) if before is None or n < before)
    return next((n for n in finished if fs.exists(context._jvm.org.apache.hadoop.fs.Path(f"{batch_path(root, n)}/_SUCCESS"))), None)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to consume its input, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
