"""The reports, each one lazy plan over all periods of a range.

``tables`` maps warehouse table names to DataFrames read with their declared schema (see
:func:`meterwise.sources.load_tables`). Report frames are returned unsorted; the export jobs sort
within each period's file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.periods import Periods, as_date, date_lit
from meterwise.operators import ad_spend, entitlements, resources, usage
from meterwise.operators.ad_spend import COST, DEFAULT_CURRENCY, SALES

Tables = Mapping[str, DataFrame]

ASIN_USAGE_COLUMNS = (
    "org_id", "name", "salesforce_id", "agency_id", "asin_cap", "has_access_to_segment",
    "segment_count", "asin_count", "date",
)
def asin_usage_order() -> list:
    """File order of both product usage reports."""
    return [F.desc("has_access_to_segment"), F.asc_nulls_last("name"), F.asc("org_id")]


def _usage_rows(tables: Tables) -> DataFrame:
    access = entitlements.org_feature_access(tables["organization"], tables["permission_grant"])
    segments = entitlements.enabled_segment_counts(tables["segment"]).withColumnRenamed("organization_id", "org_id")
    return access.join(segments, "org_id", "left")


def monthly_counts(tables: Tables, start, end) -> DataFrame:
    """Billable products per organization and month, as both product usage reports show them."""
    return usage.asin_count_by_month(tables["segment_version"], tables["segment"], tables["organization"], start, end)


def _month_days(month, first, last):
    """The days of ``month`` (a first-of-month column) inside ``[first, last]``."""
    low = F.greatest(month, date_lit(first))
    high = F.least(F.last_day(month), date_lit(last))
    return F.when(low <= high, F.sequence(low, high, F.expr("INTERVAL 1 DAY")))


def asin_usage_daily(tables: Tables, start, end, counts: DataFrame | None = None) -> DataFrame:
    """Per day and enabled, unlocked organization: caps, access flag, enabled segments, and the
    billable product count of the day's *month* (every day of a month repeats one value).

    The month counts are computed once per month, not once per day, and joined per organization
    and month before the rows fan out to days, so the wide organization x day side is never
    shuffled. Several reports can share stored ``counts`` (:func:`monthly_counts`), which look far
    smaller on disk than they are; the merge hint keeps Spark from broadcasting them.
    """
    first, last = as_date(start), as_date(end)
    periods = Periods.months(first, last)
    months = F.array(*[date_lit(m) for m in periods.starts()]) if first <= last else F.array().cast("array<date>")
    rows = _usage_rows(tables).withColumn("month", F.explode(months))
    counts = (counts or monthly_counts(tables, first, last)).withColumnRenamed("organization_id", "org_id")
    joined = rows.join(counts.hint("merge"), ["month", "org_id"], "left").withColumn("day", F.explode(_month_days(F.col("month"), first, last)))
    return joined.withColumn("date", F.col("day").cast("timestamp_ntz")).select(*ASIN_USAGE_COLUMNS)


def asin_usage_monthly(tables: Tables, start, end, counts: DataFrame | None = None) -> DataFrame:
    """The product usage rows once per month from the month of ``start`` to that of ``end``;
    ``date`` is the month's first day at midnight. ``counts`` is as in :func:`asin_usage_daily`."""
    periods = Periods.months(start, end)
    months = F.array(*[date_lit(m) for m in periods.starts()]) if periods.count else F.array().cast("array<date>")
    rows = _usage_rows(tables).withColumn("month", F.explode(months))
    counts = (counts or monthly_counts(tables, periods.first, periods.last)).withColumnRenamed("organization_id", "org_id")
    joined = rows.join(counts.hint("merge"), ["month", "org_id"], "left")
    return joined.withColumn("date", F.col("month").cast("timestamp_ntz")).select(*ASIN_USAGE_COLUMNS)


def _ad_tables(tables: Tables) -> tuple[DataFrame, ...]:
    return (
        tables["organization"], tables["account_integration"], tables["account_integration_profiles"],
        tables["ad_entity"], tables["campaign_fact"], tables["currency_conversion"], tables["calendar"],
    )


def billing_entity_ad_daily(tables: Tables, start, end, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Daily converted attributed sales and ad cost per billing entity, days with sales or spend."""
    return ad_spend.billing_entity_ad_daily(*_ad_tables(tables), start, end, currency)


def entity_day_rollup(tables: Tables, start, end, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    return ad_spend.entity_day_rollup(*_ad_tables(tables), start, end, currency)


def billing_entity_ad_monthly(tables: Tables, start, end, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Monthly sums and active days per billing entity over the daily report's days in range."""
    daily = billing_entity_ad_daily(tables, start, end, currency)
    return daily.groupBy("billing_entity_id", F.trunc("report_date_day", "month").alias("month")).agg(
        F.first("billing_entity_name").alias("billing_entity_name"),
        F.first("billing_entity_locked").alias("billing_entity_locked"),
        F.sum(SALES).alias(SALES),
        F.sum(COST).alias(COST),
        F.count(F.lit(1)).alias("active_days"),
    ).select("billing_entity_id", "billing_entity_name", "billing_entity_locked", "month", SALES, COST, "active_days")


def billing_entity_monthly_summary(tables: Tables, start, end, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Per billing entity and month: its organizations' product usage beside its ad sums."""
    entities = ad_spend.billing_entity_resolve(tables["organization"]).select("organization_id", "billing_entity_id")
    usage_rows = monthly_counts(tables, start, end).join(entities, "organization_id", "inner").groupBy(
        "month", "billing_entity_id"
    ).agg(F.sum("asin_count").alias("asin_usage"))
    ads = billing_entity_ad_monthly(tables, start, end, currency).select("month", "billing_entity_id", SALES, COST)
    return usage_rows.join(ads, ["month", "billing_entity_id"], "full").select(
        "month", "billing_entity_id", "asin_usage", SALES, COST
    )


def agency_client_counts(tables: Tables) -> DataFrame:
    """Organizations billed through each billing entity, and how many are enabled and unlocked."""
    org = tables["organization"]
    resolved = ad_spend.billing_entity_resolve(org).select("organization_id", "billing_entity_id", "billing_entity_name")
    status = org.select(
        F.col("id").alias("organization_id"),
        ((F.col("enabled") == F.lit(True)) & (F.col("locked") == 0)).alias("_active"),
    )
    return resolved.join(status, "organization_id", "inner").groupBy("billing_entity_id").agg(
        F.first("billing_entity_name").alias("billing_entity_name"),
        F.count(F.lit(1)).alias("client_orgs"),
        F.count_if(F.coalesce(F.col("_active"), F.lit(False))).alias("enabled_clients"),
    )


def asin_cap_overage_monthly(tables: Tables, start, end) -> DataFrame:
    """Monthly usage rows whose organization's product cap is set and below the count."""
    caps = tables["organization"].select(F.col("id").alias("organization_id"), "asin_cap")
    return (
        monthly_counts(tables, start, end)
        .join(caps, "organization_id", "inner")
        .where(F.col("asin_cap").isNotNull() & (F.col("asin_cap") < F.col("asin_count")))
        .select("month", "organization_id", "asin_cap", "asin_count", (F.col("asin_count") - F.col("asin_cap")).cast("bigint").alias("overage"))
    )


def asin_usage_month_over_month(tables: Tables, start, end) -> DataFrame:
    """Monthly usage beside the same organization's previous calendar month and the change.

    The month before ``start`` is computed too, so the first month has its predecessor. The
    previous value comes from a window over each organization's few monthly rows.
    """
    periods = Periods.months(start, end)
    before = periods.first.replace(year=periods.first.year - 1, month=12) if periods.first.month == 1 else periods.first.replace(month=periods.first.month - 1)
    counts = monthly_counts(tables, before, periods.last)
    by_org = Window.partitionBy("organization_id").orderBy("month")
    prior = counts.withColumn("_prev_month", F.lag("month").over(by_org)).withColumn("_prev_count", F.lag("asin_count").over(by_org))
    previous = F.when(F.col("_prev_month") == F.add_months(F.col("month"), -1), F.col("_prev_count"))
    return prior.where(F.col("month") >= date_lit(periods.first)).select(
        "month", "organization_id", "asin_count",
        previous.alias("previous_asin_count"),
        (F.col("asin_count") - previous).alias("change"),
    )


def daily_vs_monthly_usage_gap(tables: Tables, start, end) -> DataFrame:
    """Per day and organization: usage at that midnight beside the month's figure shown that day."""
    first, last = as_date(start), as_date(end)
    sv, seg, org = tables["segment_version"], tables["segment"], tables["organization"]
    daily = usage.asin_count_as_of(sv, seg, org, first, last).withColumnRenamed("asin_count", "daily_count")
    monthly = usage.asin_count_by_month(sv, seg, org, first, last)
    month_end = F.least(F.last_day("month"), date_lit(last))
    month_start = F.greatest(F.col("month"), date_lit(first))
    monthly_days = monthly.withColumn(
        "day", F.explode(F.when(month_start <= month_end, F.sequence(month_start, month_end, F.expr("INTERVAL 1 DAY"))))
    ).select("day", "organization_id", F.col("asin_count").alias("monthly_count"))
    return daily.join(monthly_days, ["day", "organization_id"], "full").select("day", "organization_id", "daily_count", "monthly_count")


ORG_RESOURCE_COLUMNS = (
    "day", "organization_id", "organization_name", "organization_locked", "organization_enabled",
    "billing_entity_id", "billing_entity_name", "billing_entity_locked", "billing_entity_enabled",
    "billing_entity_salesforce_id", "advertising_integrations", "advertising_accounts",
    "advertising_marketplaces", "advertising_campaigns", "dsp_advertising_accounts", "dsp_advertisers",
    "seller_central_accounts", "vendor_central_accounts", "spapi_marketplaces", "sov_keyword_cap",
    "asin_cap", "ad_account_cap", "sov_keywords_enabled", "sov_keywords_disabled",
    "non_free_sov_keywords_enabled", "non_free_sov_keywords_disabled", "rulebooks", "dashboard_cap",
    "dashboards", "user_cap", "org_members", "enabled_automations",
    *[f"enabled_{c}_automations" for c in resources.CAPABILITIES],
    "asin_usage",
)
def org_resource_order() -> list:
    """File order of the resource snapshot."""
    return [F.asc("billing_entity_id"), F.asc("organization_id")]


def org_resource_daily(tables: Tables, start, end) -> DataFrame:
    """The 40-column daily snapshot of each existing organization against its plan caps.

    The day-keyed metrics (each at most one row per day and organization) are stacked into one
    frame and folded by a single aggregate, and product usage comes as its changes. These and the
    organizations are dealt out by organization alone, and rows fan out to days where they lie. With
    :data:`~meterwise.session.BY_PART_OF_KEY` the last joins then need no further shuffle, so what is
    moved grows with changes, not with organizations times days. The merge hint keeps Spark from
    broadcasting a part that was small before it fanned out. All counts over the organization resource
    export come from one scan of it.
    """
    first, last = as_date(start), as_date(end)
    t = tables
    org = t["organization"]
    day_keyed = [
        resources.integration_counts(t["account_integration"], first, last),
        resources.ad_account_counts(t["account_integration"], t["account_integration_profiles"], t["ad_entity"], first, last),
        resources.org_resource_daily_metrics(t["org_resource"], first, last),
    ]
    stacked = day_keyed[0]
    for frame in day_keyed[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    metrics = [c for c in stacked.columns if c not in ("day", "organization_id")]
    folded = stacked.groupBy("day", "organization_id").agg(*[F.max(c).alias(c) for c in metrics])
    org_keyed = resources.member_counts(t["organization_members"]).join(
        resources.dsp_counts(t["account_integration"], t["account_integration_profiles"], t["ad_entity"]), "organization_id", "full"
    )
    entity = ad_spend.billing_entity_resolve(org)
    attrs = org.where(F.col("created_date").isNotNull() & (F.col("created_date") <= date_lit(last))).select(
        F.col("id").alias("organization_id"), F.col("name").alias("organization_name"),
        F.col("locked").alias("organization_locked"), F.col("enabled").alias("organization_enabled"),
        "sov_keyword_cap", "asin_cap", "ad_account_cap", "dashboard_cap", "user_cap", "created_date",
    )
    # Everything keyed by organization alone is joined before the rows fan out to days.
    per_org = attrs.join(entity, "organization_id", "inner").join(org_keyed, "organization_id", "left")
    first_day = F.greatest(F.col("created_date"), date_lit(first))
    days = F.when(first_day <= date_lit(last), F.sequence(first_day, date_lit(last), F.expr("INTERVAL 1 DAY")))
    periods = Periods.days(first, last)
    changes = usage.asin_count_changes(t["segment_version"], t["segment"], org, periods).repartition("organization_id")
    used = changes.select("organization_id", periods.each().alias("day"), F.col("asin_count").alias("asin_usage"))
    report = per_org.repartition("organization_id").withColumn("day", F.explode(days))
    for part in (folded.repartition("organization_id"), used):
        report = report.join(part.hint("merge"), ["organization_id", "day"], "left")
    return report.withColumn("day", F.col("day").cast("timestamp_ntz")).select(*ORG_RESOURCE_COLUMNS)


CAP_MEASURES = (
    ("asin", "asin_usage", "asin_cap"),
    ("ad_account", "advertising_accounts", "ad_account_cap"),
    ("dashboard", "dashboards", "dashboard_cap"),
    ("user", "org_members", "user_cap"),
    ("sov_keyword", "sov_keywords_enabled", "sov_keyword_cap"),
)


def resource_cap_overage_daily(tables: Tables, start, end) -> DataFrame:
    """Per day, organization and cap: reported measures above the organization's plan cap."""
    snapshot = org_resource_daily(tables, start, end)
    entries = F.array(*[
        F.struct(F.lit(cap).alias("cap"), F.col(cap_col).cast("bigint").alias("cap_value"), F.col(measure).cast("bigint").alias("measure"))
        for cap, measure, cap_col in CAP_MEASURES
    ])
    caps = snapshot.select(F.to_date("day").alias("day"), "organization_id", "billing_entity_id", F.explode(entries).alias("_e")).select(
        "day", "organization_id", "billing_entity_id", "_e.cap", "_e.cap_value", "_e.measure"
    )
    return caps.where(F.col("measure") > F.col("cap_value")).withColumn("excess", F.col("measure") - F.col("cap_value"))
