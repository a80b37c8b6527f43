"""Declared schemas are enforced on read; JDBC reads conform too; a snapshot keeps every row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterwise.schemas import TABLES
from meterwise.sources import SchemaMismatch, conform, load_tables, read_jdbc_table


def test_every_table_reads_with_declared_types(spark, data_root):
    tables = load_tables(spark, str(data_root / "sf0.001"))
    for name, df in tables.items():
        assert df.schema.simpleString() == TABLES[name].simpleString(), name


def test_missing_column_fails(spark, data_root):
    org = spark.read.parquet(str(data_root / "sf0.001" / "organization.parquet")).drop("locked")
    with pytest.raises(SchemaMismatch):
        conform(org, TABLES["organization"], "organization")


def test_mistyped_column_fails(spark, data_root):
    org = spark.read.parquet(str(data_root / "sf0.001" / "organization.parquet")).withColumn("created_date", F.lit(1.5))
    with pytest.raises(SchemaMismatch):
        conform(org, TABLES["organization"], "organization")


def test_unreadable_text_fails_at_run_time(spark, data_root):
    org = spark.read.parquet(str(data_root / "sf0.001" / "organization.parquet")).withColumn("enabled", F.lit("maybe"))
    with pytest.raises(Exception):
        conform(org, TABLES["organization"], "organization").collect()
    readable = org.withColumn("enabled", F.lit("TRUE"))
    assert conform(readable, TABLES["organization"], "organization").where("enabled").count() == org.count()


def test_jdbc_table_reads_in_partitions(spark, data_root):
    url = "jdbc:derby:memory:meterwise_test;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    source = load_tables(spark, str(data_root / "sf0.001"), ["segment"])["segment"]
    source.write.format("jdbc").option("url", url).option("dbtable", "SEGMENT").options(**props).mode("overwrite").save()
    read = read_jdbc_table(spark, url, "segment", props, dbtable="SEGMENT", partition_column="ID", lower_bound=0,
                           upper_bound=source.count(), num_partitions=4)
    assert read.rdd.getNumPartitions() == 4
    assert read.schema.simpleString() == TABLES["segment"].simpleString()
    assert read.exceptAll(source).count() == 0 and source.exceptAll(read).count() == 0


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("text,kind,fits", [
    ("1.239", "decimal(18,2)", False), ("1.2300", "decimal(18,2)", True), ("abc", "decimal(18,2)", False),
    ("2024-01-02 03:04:05", "date", False), ("2024-01-02", "date", True),
    ("2024-01-02 03:04:05+05:00", "timestamp_ntz", False), ("2024-01-02 03:04:05.5", "timestamp_ntz", True),
    ("1.5", "bigint", False), (" 15 ", "bigint", True), ("abc", "int", False), (None, "date", True),
])
def test_text_is_read_unchanged_or_fails(spark, ansi, text, kind, fits):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        schema = spark.createDataFrame([], f"value {kind}").schema
        read = conform(spark.createDataFrame([(text,)], "value string"), schema)
        if fits:
            assert (read.first().value is None) == (text is None)
        else:
            with pytest.raises(Exception, match="unchanged"):
                read.collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
