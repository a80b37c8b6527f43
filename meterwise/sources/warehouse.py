"""Read warehouse tables with their declared schema.

A table is either a Parquet file or directory under a location (``<location>/<name>.parquet`` or
``<location>/<name>``) or a JDBC table. Both are conformed to the schema in
:mod:`meterwise.schemas`: a missing column fails, an identical or losslessly widened type passes,
and a text column is cast so that a value that can't be read unchanged as the declared type fails
the job, whatever the session's settings. Nothing is coerced silently.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.schemas import ADDITIONS, TABLES


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it under an incompatible type."""


_WIDENINGS = {
    (T.ByteType, T.IntegerType), (T.ShortType, T.IntegerType),
    (T.ByteType, T.LongType), (T.ShortType, T.LongType), (T.IntegerType, T.LongType),
}


def _strict_cast(column: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    if source == target:
        return column
    if (type(source), type(target)) in _WIDENINGS:
        return column.cast(target)
    if isinstance(source, T.DecimalType) and isinstance(target, T.DecimalType):
        if source.scale <= target.scale and source.precision - source.scale <= target.precision - target.scale:
            return column.cast(target)
    if isinstance(source, T.StringType):
        if isinstance(target, T.BooleanType):
            lowered = F.lower(F.trim(column))
            return (
                F.when(column.isNull(), F.lit(None).cast(target))
                .when(lowered == "true", F.lit(True))
                .when(lowered == "false", F.lit(False))
                .otherwise(F.raise_error(F.concat(F.lit(f"unreadable boolean in {name}: "), column)))
            )
        return _exact_cast(column, target, name)
    raise SchemaMismatch(f"column {name}: stored as {source.simpleString()}, declared {target.simpleString()}")


def _exact_cast(text: Column, target: T.DataType, name: str) -> Column:
    """Read text as a type, or raise if that would change the value or isn't possible.

    Blanks around a value don't count. Numbers may have fewer or more zeros than declared; dates
    and timestamps must be written as such, without a time of day or an offset that would be cut.
    """
    trimmed = F.trim(text)
    value = trimmed.try_cast(target)
    if isinstance(target, T.DecimalType):
        exact = trimmed.try_cast(T.DecimalType(38, 18)) == value
    elif isinstance(target, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        exact = trimmed.rlike("^[+-]?[0-9]+$")
    elif isinstance(target, T.DateType):
        exact = trimmed.rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
    elif isinstance(target, (T.TimestampNTZType, T.TimestampType)):
        exact = trimmed.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]{1,6})?)?)?$")
    else:
        exact = F.lit(True)
    failed = F.raise_error(F.concat(F.lit(f"{name} can't be read as {target.simpleString()} unchanged: "), text))
    return F.when(text.isNull() | (value.isNotNull() & exact), value).otherwise(failed.cast(target))


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns of ``df`` in declared order, with declared types.

    Extra source columns are dropped. Raises :class:`SchemaMismatch` when a declared column is
    missing or its stored type cannot be read as the declared one without loss.
    """
    stored = {f.name.lower(): f for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        source = stored.get(field.name.lower())
        if source is None:
            raise SchemaMismatch(f"{table} lacks declared column {field.name}")
        cast = _strict_cast(F.col(f"`{source.name}`"), source.dataType, field.dataType, f"{table}.{field.name}")
        columns.append(cast.alias(field.name))
    return df.select(*columns)


def parquet_path(spark: SparkSession, location: str, name: str) -> str:
    """Path of table ``name`` under ``location``: ``<name>.parquet`` if present, else ``<name>``.

    The location's own file system is asked, so any location that Spark can read will do.
    """
    single = f"{location.rstrip('/')}/{name}.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(single)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return single
    return f"{location.rstrip('/')}/{name}"


def read_table(spark: SparkSession, location: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table under ``location`` and conform it to its declared schema."""
    declared = schema if schema is not None else {**TABLES, **ADDITIONS}[name]
    raw = spark.read.parquet(parquet_path(spark, location, name))
    return conform(raw, declared, name)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: Mapping[str, str] | None = None,
    *,
    dbtable: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read one warehouse table over JDBC and conform it to its declared schema.

    With ``partition_column`` the read is split into ``num_partitions`` range queries so that the
    executors fetch in parallel. Partitioned reads do not share one database snapshot: stage the
    tables with :func:`meterwise.sources.stage_snapshot` before reporting from a live database.
    """
    declared = schema if schema is not None else TABLES[name]
    # Warehouse timestamps carry no zone: read them as TIMESTAMP_NTZ, never shifted.
    reader = (
        spark.read.format("jdbc").option("url", url).option("dbtable", dbtable or name)
        .option("preferTimestampNTZ", "true")
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return conform(reader.load(), declared, name)


def spread(df: DataFrame) -> DataFrame:
    """Spread a table read as fewer splits than the cluster has cores (e.g. one large row group).

    A table stored as many files is returned unchanged, so this adds no shuffle at scale; a
    one-split table would otherwise put all of its rows, and everything generated from them,
    in a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def load_tables(spark: SparkSession, location: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Read the named tables (all twelve by default) from one Parquet location."""
    return {name: read_table(spark, location, name) for name in (names or TABLES)}
