"""Compare CSV files left by earlier exports with the reports as they are computed now."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.functions.periods import Periods
from meterwise.plans import exports, reports
from meterwise.session import materialize
from meterwise.sinks.csv_export import csv_ready


def differing_cells(old: DataFrame, new: DataFrame, period: str, key: str) -> DataFrame:
    """Cells in which the text columns of ``old`` differ from the typed ones of ``new``.

    Rows match on the day of ``period`` and on ``key``. Each old value is read as its column's present
    type, so 1.50 equals 1.5; one that can't be read so differs from everything. An empty field
    equals null and empty text. A row without a partner gives one row, with an empty ``column_name``.
    """
    types = {field.name: field.dataType for field in new.schema.fields}
    keys = ["period", "organization_id"]
    before = old.select(
        F.to_date(F.col(period).try_cast(types[period])).alias("period"),
        F.col(key).try_cast("bigint").alias("organization_id"),
        F.struct(*old.columns).alias("old"),
    )
    after = csv_ready(new).select(
        F.to_date(F.col(period).try_cast(types[period])).alias("period"),
        F.col(key).cast("bigint").alias("organization_id"),
        F.struct(*new.columns).alias("new"),
    )
    cell = "struct<column_name: string, difference: string, old_value: string, new_value: string>"

    def row(difference: str, name: str = "", old_value=None, new_value=None):
        values = [F.lit(name), F.lit(difference), F.lit(None) if old_value is None else old_value, F.lit(None) if new_value is None else new_value]
        return F.struct(*values).cast(cell)

    changed = []
    for name, dtype in types.items():
        was, now = (F.nullif(F.col(f"{side}.`{name}`"), F.lit("")) for side in ("old", "new"))
        same = was.eqNullSafe(now)
        if not isinstance(dtype, T.StringType):
            same = same | F.coalesce(was.try_cast(dtype) == now.try_cast(dtype), F.lit(False))
        changed.append(F.when(~same, row("changed", name, was, now)))
    cells = (
        F.when(F.col("new").isNull(), F.array(row("only_old")))
        .when(F.col("old").isNull(), F.array(row("only_new")))
        .otherwise(F.filter(F.array(*changed), lambda found: found.isNotNull()))
    )
    return before.join(after, keys, "full").select(*keys, F.inline(cells))


def compare_exports(tables: Mapping[str, DataFrame], folder: str, start, end) -> DataFrame:
    """Differences between the files below ``folder`` and all four reports for ``[start, end]``.

    Every day, and every month that touches the range, must have its file, named as the exports do.
    Returns ``report``, ``period``, ``organization_id``, ``column_name``, ``difference``
    ("changed", "only_old" or "only_new"), ``old_value`` and ``new_value``.
    """
    days, months = Periods.days(start, end).starts(), Periods.months(start, end).starts()
    # Both product usage reports show the same counts.
    counts = materialize(reports.monthly_counts(tables, start, end), "asin_counts")
    compared = [
        ("asin_usage_daily", partial(reports.asin_usage_daily, counts=counts), days, exports.ASIN_DAILY_FILE.format, "date", "org_id"),
        ("asin_usage_monthly", partial(reports.asin_usage_monthly, counts=counts), months, exports.monthly_file, "date", "org_id"),
        ("billing_entity_ad_daily", reports.billing_entity_ad_daily, days, exports.BILLING_DAILY_FILE.format, "report_date_day", "billing_entity_id"),
        ("org_resource_daily", reports.org_resource_daily, days, exports.ORG_RESOURCE_FILE.format, "day", "organization_id"),
    ]
    spark = tables["organization"].sparkSession
    found = []
    for report, compute, periods, file_name, period, key in compared:
        new = compute(tables, start, end)
        texts = T.StructType([T.StructField(name, T.StringType()) for name in new.columns])
        # Names may hold line breaks; a header that differs from the report's columns fails the job.
        reader = spark.read.schema(texts).options(header=True, enforceSchema=False, multiLine=True, escape='"', mode="FAILFAST")
        old = reader.csv([f"{folder.rstrip('/')}/{file_name(one)}" for one in periods])
        cells = differing_cells(old, new, period, key)
        found.append(cells.select(F.lit(report).alias("report"), "period", "organization_id", "column_name", "difference", "old_value", "new_value"))
    return reduce(DataFrame.unionByName, found)
