"""Backfill the four reports with each organization's agency, status and caps as they were at the time.

The plain reports apply today's values to every period. What doesn't depend on them, such as usage and
resource counts, is computed once for all organizations; the values of the day are joined to it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions import stretches
from meterwise.functions.periods import Periods, as_date
from meterwise.operators import ad_spend
from meterwise.operators.ad_spend import COST, DEFAULT_CURRENCY, SALES
from meterwise.operators.organizations import billed_states, organization_states
from meterwise.plans import exports, reports
from meterwise.session import BY_PART_OF_KEY, materialize, settings
from meterwise.sinks import csv_period_export

Tables = Mapping[str, DataFrame]

#: Folder of the dated files below the output folder, so that they never replace the plain reports' files.
FOLDER = "as_dated"


def _on_day(rows: DataFrame, key: str, day: Column, states: DataFrame) -> DataFrame:
    """Each row with the state that organization ``key`` had on ``day``; rows without one are dropped.

    Rows that repeat from day to day take little room in their files, but a hundred times as much in
    memory. The merge hint keeps Spark from broadcasting them on account of the files' size.
    """
    known = states.withColumnRenamed("organization_id", "_id").hint("merge")
    return rows.withColumn("_day", day).join(known, (F.col(key) == F.col("_id")) & F.col("_day").between(F.col("first"), F.col("last")))


def usage_rows(base: DataFrame, states: DataFrame, day: Column) -> DataFrame:
    """Product usage rows of the organizations that were enabled and not locked on ``day``."""
    active = states.where("enabled and locked = 0").select("organization_id", "agency_id", "asin_cap", "first", "last")
    return _on_day(base.drop("agency_id", "asin_cap"), "org_id", day, active).select(*reports.ASIN_USAGE_COLUMNS)


def resource_rows(base: DataFrame, states: DataFrame) -> DataFrame:
    """The resource snapshot with each day's status, caps and billing entity."""
    billed = billed_states(states).withColumnsRenamed({"locked": "organization_locked", "enabled": "organization_enabled"})
    dated = [name for name in base.columns if name in billed.columns and name != "organization_id"]
    return _on_day(base.drop(*dated), "organization_id", F.to_date("day"), billed).select(*reports.ORG_RESOURCE_COLUMNS)


def billing_rows(tables: Tables, facts_usd: DataFrame, states: DataFrame, start, end) -> DataFrame:
    """Daily sales and cost of whoever was billed for each organization on the day.

    A campaign counts once per entity and day, through however many organizations the entity reaches it.
    """
    entities = billed_states(states).select("organization_id", "billing_entity_id", "first", "last")
    links = ad_spend.active_org_profiles(tables["account_integration"], tables["account_integration_profiles"])
    profiles = stretches.disjoint(links.join(entities, "organization_id"), ["billing_entity_id", "profile_id"])
    campaigns = ad_spend.campaigns(tables["ad_entity"]).select(F.col("id").alias("campaign_id"), "profile_id")
    reach = stretches.disjoint(profiles.join(campaigns, "profile_id"), ["billing_entity_id", "campaign_id"])
    sums = (
        facts_usd.join(reach, "campaign_id").where("report_date between first and last")
        .groupBy("billing_entity_id", F.col("report_date").alias("report_date_day")).agg(F.sum(SALES).alias(SALES), F.sum(COST).alias(COST))
    )
    days = F.broadcast(ad_spend.calendar_days(tables["calendar"], start, end).withColumnRenamed("day", "report_date_day"))
    active = ad_spend.active_entity_days(sums.join(days, "report_date_day", "left_semi"))
    named = states.select("organization_id", F.col("name").alias("billing_entity_name"), F.col("locked").alias("billing_entity_locked"), "first", "last")
    return _on_day(active, "billing_entity_id", F.col("report_date_day"), named).select(
        "billing_entity_id", "billing_entity_name", "billing_entity_locked", "report_date_day", SALES, COST
    )


def _compared(dated: DataFrame, plain: DataFrame, period: str) -> DataFrame:
    """Rows per period, and how many of them only one of the two frames has, over all columns."""
    both = dated.withColumn("_dated", F.lit(True)).unionByName(plain.withColumn("_dated", F.lit(False)))
    rows = both.groupBy(*dated.columns).agg(F.count_if("_dated").alias("_new"), F.count_if(~F.col("_dated")).alias("_old"))
    return rows.groupBy(F.to_date(period).alias("period")).agg(
        F.sum("_new").alias("rows_written"),
        F.sum(F.when(F.col("_old") == 0, F.col("_new")).otherwise(0)).alias("rows_changed"),
        F.sum(F.when(F.col("_new") == 0, F.col("_old")).otherwise(0)).alias("rows_dropped"),
    )


def reports_backfill_dated(tables: Tables, organization_history: DataFrame, start, end, output: str, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Write all four reports for ``[start, end]`` with the organizations' values of each period.

    A day takes that day's values, a month those of its last day. The files have the plain reports' names,
    below :data:`FOLDER` in ``output``. Returns ``report``, ``period``, ``rows_written``, ``rows_changed``
    (written, but not in the plain report) and ``rows_dropped`` (only in the plain report).
    """
    start, end = as_date(start), as_date(end)
    days, months = Periods.days(start, end), Periods.months(start, end)
    organization = tables["organization"]
    spark = organization.sparkSession
    # A month's last day may lie after the range.
    until = (months.last + dt.timedelta(days=31)).replace(day=1)
    states = materialize(organization_states(organization, organization_history, min(start, months.first), until), "organization_states")
    today = organization_states(organization, organization_history.where(F.lit(False)), min(start, months.first), until)

    everyone = {**tables, "organization": organization.withColumns({"enabled": F.lit(True), "locked": F.lit(0)})}
    own_bill = {**tables, "organization": organization.withColumn("agency_id", F.lit(None).cast("bigint"))}
    counts = materialize(reports.monthly_counts(everyone, start, end), "asin_counts")
    daily = materialize(reports.asin_usage_daily(everyone, start, end, counts), "asin_usage_base")
    monthly = materialize(reports.asin_usage_monthly(everyone, start, end, counts), "asin_usage_base")
    with settings(spark, BY_PART_OF_KEY):
        resources = materialize(reports.org_resource_daily(own_bill, start, end), "org_resource_base")
    facts_usd = materialize(ad_spend.campaign_facts_usd(tables["campaign_fact"], tables["currency_conversion"], start, end, currency), "campaign_facts_usd")

    day, month_end = F.to_date("date"), F.last_day(F.to_date("date"))
    runs = [
        ("asin_usage_daily", lambda s: usage_rows(daily, s, day), days, "date", exports.ASIN_DAILY_FILE.format, reports.asin_usage_order()),
        ("asin_usage_monthly", lambda s: usage_rows(monthly, s, month_end), months, "date", exports.monthly_file, reports.asin_usage_order()),
        ("billing_entity_ad_daily", lambda s: billing_rows(tables, facts_usd, s, start, end), days, "report_date_day",
         exports.BILLING_DAILY_FILE.format, [F.asc("billing_entity_id")]),
        ("org_resource_daily", lambda s: resource_rows(resources, s), days, "day", exports.ORG_RESOURCE_FILE.format, reports.org_resource_order()),
    ]
    listed, compared = [], []
    for report, rows, periods, column, file_name, order in runs:
        dated = materialize(rows(states), report)
        csv_period_export(dated, column, periods.starts(), f"{output.rstrip('/')}/{FOLDER}", file_name, order)
        listed += [(report, period) for period in periods.starts()]
        compared.append(_compared(dated, rows(today), column).withColumn("report", F.lit(report)))
    figures = ["rows_written", "rows_changed", "rows_dropped"]
    return spark.createDataFrame(listed, "report string, period date").join(reduce(DataFrame.unionByName, compared), ["report", "period"], "left").select(
        "report", "period", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in figures]
    )
