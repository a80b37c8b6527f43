"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from meterwise.session import run_dir

#: Where this process has written the tables that it still refers to.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to a fresh folder that all executors share, and read it back.

    Later jobs then start from files that outlive any executor. The shuffle files of the job that
    wrote them are freed at once.
    """
    spark = frame.sparkSession
    path = run_dir(spark, purpose)
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)
    table = spark.read.schema(frame.schema).parquet(path)
    _written[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that :func:`stored` gave. Frames derived from it can't be read again."""
    context = table.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
