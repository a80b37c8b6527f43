"""Keep the daily billing-entity ad figures current while campaign facts stream in.

Facts may arrive in any order, weeks late, repeated or restated; none is dropped for lateness.
Each batch converts its facts at the day's rate and adds them up per day and campaign. For every day
that it touches, it reads the day's stored sums, adds its own and stores the new ones in a folder of
the batch and day. A list of which batch has each day's latest sums goes with every batch. So a batch
reads the days it changes and no others, however long the history, and running it again after a
failure starts from the same sums. Each changed day has its CSV file rewritten in full.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.functions.periods import as_date, date_lit
from meterwise.operators import ad_spend
from meterwise.operators.ad_spend import COST, DEFAULT_CURRENCY, SALES
from meterwise.plans.exports import BILLING_DAILY_FILE
from meterwise.schemas import CAMPAIGN_FACT
from meterwise.sinks import csv_period_export
from meterwise.streaming.common import batch_path, file_stream, keep_parameters, last_batch, run_to_end

PARTIAL_SCHEMA = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField(SALES, T.DecimalType(38, 8)),
    T.StructField(COST, T.DecimalType(38, 8)),
])


def latest_sums(spark: SparkSession, state: str, before: int | None = None) -> dict[dt.date, int]:
    """For each day of the range with facts, the batch that has its latest sums."""
    batch = last_batch(spark, f"{state}/latest", before)
    if batch is None:
        return {}
    rows = spark.read.schema("report_date date, batch long").parquet(batch_path(f"{state}/latest", batch)).collect()
    return {row.report_date: row.batch for row in rows}


def stored_sums(spark: SparkSession, state: str, days: Mapping[dt.date, int]) -> DataFrame:
    """Converted sums per day and campaign, of some days as a batch has stored each."""
    if not days:
        return spark.createDataFrame([], PARTIAL_SCHEMA)
    folders = [f"{batch_path(f'{state}/days', batch)}/report_date={day}" for day, batch in days.items()]
    stored = spark.read.schema(PARTIAL_SCHEMA).option("basePath", f"{state}/days").parquet(*folders)
    return stored.select(*PARTIAL_SCHEMA.names)


def _rows(tables: Mapping[str, DataFrame], facts_usd: DataFrame, start, end) -> DataFrame:
    return ad_spend.billing_rows_from_facts(
        tables["organization"], tables["account_integration"], tables["account_integration_profiles"],
        tables["ad_entity"], tables["calendar"], facts_usd, start, end,
    )


def billing_entity_ad_stream(
    spark: SparkSession,
    facts_path: str,
    tables: Mapping[str, DataFrame],
    start,
    end,
    state: str,
    output: str,
    currency: str = DEFAULT_CURRENCY,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume the fact stream at ``facts_path`` until caught up; returns the current rows.

    ``state`` holds the checkpoint and the stored sums; reuse it to resume, with the same range and
    currency. ``tables`` holds the static tables (organization, integrations, links, ad entities,
    rates, calendar).
    """
    first, last = as_date(start), as_date(end)
    keep_parameters(spark, state, start=first, end=last, currency=currency)
    rates = ad_spend.rates_for_join(tables["currency_conversion"], first, last, currency)

    def process(batch: DataFrame, batch_id: int) -> None:
        facts = batch.where(F.col("report_date").between(date_lit(first), date_lit(last)))
        partial = (
            facts.join(rates, ["report_date", "currency_code_id"], "inner")
            .groupBy("report_date", "campaign_id")
            .agg(
                F.sum(F.col("combined_attributed_sales_14_day") * F.col("rate")).cast(PARTIAL_SCHEMA[SALES].dataType).alias(SALES),
                F.sum(F.col("cost") * F.col("rate")).cast(PARTIAL_SCHEMA[COST].dataType).alias(COST),
            )
        )
        session = batch.sparkSession
        target = batch_path(f"{state}/partials", batch_id)
        partial.write.mode("overwrite").parquet(target)
        added = session.read.schema(PARTIAL_SCHEMA).parquet(target)
        # The days a batch changed are at most the days of the range.
        changed = sorted(r.report_date for r in added.select("report_date").distinct().collect())
        latest = latest_sums(session, state, before=batch_id)
        if changed:
            earlier = stored_sums(session, state, {day: latest[day] for day in changed if day in latest})
            sums = earlier.unionByName(added).groupBy("report_date", "campaign_id").agg(
                *[F.sum(name).cast(PARTIAL_SCHEMA[name].dataType).alias(name) for name in (SALES, COST)]
            )
            sums.write.mode("overwrite").partitionBy("report_date").parquet(batch_path(f"{state}/days", batch_id))
        latest |= dict.fromkeys(changed, batch_id)
        session.createDataFrame(list(latest.items()), "report_date date, batch long").coalesce(1).write.mode("overwrite").parquet(
            batch_path(f"{state}/latest", batch_id)
        )
        if changed:
            facts_usd = stored_sums(session, state, dict.fromkeys(changed, batch_id))
            csv_period_export(_rows(tables, facts_usd, first, last), "report_date_day", changed, output,
                              BILLING_DAILY_FILE.format, [F.asc("billing_entity_id")])

    stream = file_stream(spark, facts_path, CAMPAIGN_FACT, "campaign_fact", max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return _rows(tables, stored_sums(spark, state, latest_sums(spark, state)), first, last)
