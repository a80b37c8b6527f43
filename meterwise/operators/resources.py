"""Organization resource counts for the daily resource snapshot.

Day-keyed counts see a row on day ``d`` only when its change stamp equals ``d`` at midnight
exactly: the snapshot counts rows *last changed* at a nightly sync, not rows that exist. A time
of day, even one microsecond past midnight, misses every day. The stamp is matched by deriving
the day from the timestamp (an equality, no join against the days), after a literal range filter
that reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.periods import date_lit, ts_lit, as_date
from meterwise.operators.ad_spend import billing_entity_resolve, qualifying_links

#: Automation capabilities the snapshot reports one count for, in column order.
CAPABILITIES = (
    "time_parting", "roi_optimization", "advanced_budget_control", "asin_harvesting",
    "budget_pacing", "keyword_harvesting", "sov_targeting",
)


def stamped(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows whose ``column`` is exactly midnight of a day in ``[start, end]``, with that ``day``."""
    ts = F.col(column)
    return (
        df.where(ts.between(ts_lit(as_date(start)), ts_lit(as_date(end))))
        .where(ts == F.to_date(ts).cast("timestamp_ntz"))
        .withColumn("day", F.to_date(ts))
    )


def _resources(org_resource: DataFrame, kind: str) -> DataFrame:
    return org_resource.where(F.col("resource_type") == F.lit(kind))


def _count_if(condition: Column, name: str) -> Column:
    return F.count_if(F.coalesce(condition, F.lit(False))).alias(name)


def integration_counts(account_integration: DataFrame, start, end) -> DataFrame:
    """Integrations per organization stamped at each day's midnight, whatever ``active_int`` holds."""
    return stamped(account_integration, "updated_at", start, end).groupBy("day", "organization_id").agg(
        F.count(F.lit(1)).alias("advertising_integrations")
    )


def ad_account_counts(account_integration: DataFrame, account_integration_profiles: DataFrame, ad_entity: DataFrame, start, end) -> DataFrame:
    """Accounts, marketplaces and campaigns per organization through links stamped that day.

    Links are not deduplicated, so a profile linked twice counts its campaigns twice; a profile
    without campaigns counts nowhere. Campaigns are first counted per profile, so the link side
    never fans out into link x campaign rows.
    """
    camp = ad_entity.where(F.col("entity_type") == F.lit("campaign"))
    per_profile = camp.groupBy("profile_id").agg(F.count(F.lit(1)).alias("_campaigns"))
    markets = camp.where(F.col("country_code").isNotNull()).select("profile_id", "country_code").distinct()
    links = stamped(qualifying_links(account_integration, account_integration_profiles), "link_updated_at", start, end).select(
        "day", "organization_id", "profile_id"
    )
    counted = links.join(per_profile, "profile_id", "inner").groupBy("day", "organization_id").agg(
        F.count_distinct("profile_id").alias("advertising_accounts"),
        F.sum("_campaigns").cast("bigint").alias("advertising_campaigns"),
    )
    marketplaces = (
        links.select("day", "organization_id", "profile_id").distinct()
        .join(markets, "profile_id", "inner")
        .groupBy("day", "organization_id")
        .agg(F.count_distinct("country_code").alias("advertising_marketplaces"))
    )
    return counted.join(marketplaces, ["day", "organization_id"], "left").select(
        "day", "organization_id", "advertising_accounts",
        F.coalesce(F.col("advertising_marketplaces"), F.lit(0)).cast("bigint").alias("advertising_marketplaces"),
        "advertising_campaigns",
    )


def automation_counts(org_resource: DataFrame, start, end) -> DataFrame:
    """Enabled automation tasks stamped that day, in total and per named capability.

    The group exists for any stamped task, enabled or not, so counts are 0 rather than NULL.
    """
    tasks = stamped(_resources(org_resource, "automation_task"), "updated_at", start, end)
    enabled = F.col("enabled_int") == 1
    return tasks.groupBy("day", "organization_id").agg(
        _count_if(enabled, "enabled_automations"),
        *[_count_if(enabled & (F.col("capability_id") == F.lit(c)), f"enabled_{c}_automations") for c in CAPABILITIES],
    )


def seller_vendor_counts(org_resource: DataFrame, start, end) -> DataFrame:
    """Seller and vendor integrations stamped that day and their distinct marketplaces."""
    rows = stamped(_resources(org_resource, "seller_central_integration"), "updated_at", start, end).where(
        F.col("seller_central_account_id").isNotNull()
    )
    return rows.groupBy("day", "organization_id").agg(
        _count_if(F.col("integration_type") == F.lit("seller_central"), "seller_central_accounts"),
        _count_if(F.col("integration_type") == F.lit("vendor_central"), "vendor_central_accounts"),
        F.count_distinct(F.coalesce(F.col("country"), F.col("region"))).alias("spapi_marketplaces"),
    )


def _keyword_rows(org_resource: DataFrame, start, end) -> DataFrame:
    return _resources(org_resource, "sov_keyword_subscription").where(
        F.col("updated_date").between(date_lit(start), date_lit(end))
    ).withColumn("day", F.col("updated_date"))


def keyword_counts(org_resource: DataFrame, start, end) -> DataFrame:
    """Keyword subscriptions changed that day: state exactly 'enabled', and any other non-NULL state."""
    state = F.col("subscription_state")
    return _keyword_rows(org_resource, start, end).groupBy("day", "organization_id").agg(
        _count_if(state == F.lit("enabled"), "sov_keywords_enabled"),
        _count_if(state != F.lit("enabled"), "sov_keywords_disabled"),
    )


def non_free_keyword_counts(org_resource: DataFrame, start, end) -> DataFrame:
    """The keyword counts restricted to keywords whose ``downstream_managed`` is false (billable)."""
    state = F.col("subscription_state")
    rows = _keyword_rows(org_resource, start, end).where(F.col("downstream_managed").eqNullSafe(False))
    return rows.groupBy("day", "organization_id").agg(
        _count_if(state == F.lit("enabled"), "non_free_sov_keywords_enabled"),
        _count_if(state != F.lit("enabled"), "non_free_sov_keywords_disabled"),
    )


def rulebook_counts(org_resource: DataFrame, start, end) -> DataFrame:
    """Rulebooks stamped at each day's midnight, repeated rows included."""
    return stamped(_resources(org_resource, "rulebook"), "updated_at", start, end).groupBy("day", "organization_id").agg(
        F.count(F.lit(1)).alias("rulebooks")
    )


def dashboard_counts(org_resource: DataFrame, start, end) -> DataFrame:
    """Dashboards stamped at each day's midnight, repeated rows included."""
    return stamped(_resources(org_resource, "dashboard"), "updated_at", start, end).groupBy("day", "organization_id").agg(
        F.count(F.lit(1)).alias("dashboards")
    )


def member_counts(organization_members: DataFrame) -> DataFrame:
    """Membership rows per organization, without deduplication; the same on every report day."""
    return organization_members.groupBy("organization_id").agg(F.count(F.lit(1)).alias("org_members"))


def dsp_counts(account_integration: DataFrame, account_integration_profiles: DataFrame, ad_entity: DataFrame) -> DataFrame:
    """DSP accounts (profiles with an advertiser) and advertisers per organization; no date filter."""
    pairs = qualifying_links(account_integration, account_integration_profiles).select("organization_id", "profile_id").distinct()
    advertisers = ad_entity.where(F.col("entity_type") == F.lit("dsp_advertiser")).select(
        F.col("id").alias("advertiser_id"), "profile_id"
    )
    return pairs.join(advertisers, "profile_id", "inner").groupBy("organization_id").agg(
        F.count_distinct("profile_id").alias("dsp_advertising_accounts"),
        F.count_distinct("advertiser_id").alias("dsp_advertisers"),
    )


def orgs_as_of(organization: DataFrame, start, end) -> DataFrame:
    """Organizations existing on each day of the range (``created_date <= day``) with their entity.

    Each organization generates only the days it exists, so no row is built and then discarded.
    """
    entities = billing_entity_resolve(organization).select("organization_id", "billing_entity_id")
    orgs = organization.where(F.col("created_date").isNotNull() & (F.col("created_date") <= date_lit(end))).select(
        F.col("id").alias("organization_id"), "created_date"
    )
    first = F.greatest(F.col("created_date"), date_lit(start))
    days = F.when(first <= date_lit(end), F.sequence(first, date_lit(end), F.expr("INTERVAL 1 DAY")))
    return (
        orgs.join(entities, "organization_id", "inner")
        .withColumn("day", F.explode(days))
        .select("day", "organization_id", "billing_entity_id")
    )


def midnight_stamp_coverage(account_integration: DataFrame, account_integration_profiles: DataFrame, org_resource: DataFrame, start, end) -> DataFrame:
    """Per source and day: rows changed that day against rows stamped exactly at its midnight."""
    low, high = ts_lit(as_date(start)), F.date_add(date_lit(end), 1).cast("timestamp_ntz")
    sources = [
        account_integration.select(F.lit("account_integration").alias("source"), "updated_at"),
        account_integration_profiles.select(F.lit("account_integration_profiles").alias("source"), "updated_at"),
        org_resource.where(F.col("resource_type").isin("automation_task", "rulebook", "dashboard", "seller_central_integration")).select(
            F.col("resource_type").alias("source"), "updated_at"
        ),
    ]
    rows = sources[0].unionByName(sources[1]).unionByName(sources[2])
    ts = F.col("updated_at")
    return (
        rows.where((ts >= low) & (ts < high))
        .groupBy("source", F.to_date(ts).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("updated_rows"),
            F.count_if(ts == F.to_date(ts).cast("timestamp_ntz")).alias("stamped_rows"),
        )
    )


def org_resource_daily_metrics(org_resource: DataFrame, start, end) -> DataFrame:
    """Every per-day organization resource count of the snapshot from one scan and one aggregate.

    Equal to the seller, keyword, non-free keyword, rulebook, dashboard and automation counts
    joined on (day, organization): a component with no rows for the group stays NULL, one with
    rows counts 0 or more. Keyword subscriptions are dated by ``updated_date``, the other resources
    by an exact midnight ``updated_at``.
    """
    first, last = as_date(start), as_date(end)
    kind = F.col("resource_type")
    ts = F.col("updated_at")
    stamped_day = F.when(ts == F.to_date(ts).cast("timestamp_ntz"), F.to_date(ts))
    rows = org_resource.where(
        kind.isin("automation_task", "rulebook", "dashboard", "seller_central_integration", "sov_keyword_subscription")
        & (
            ts.between(ts_lit(first), ts_lit(last))
            | F.col("updated_date").between(date_lit(first), date_lit(last))
        )
    ).withColumn(
        "day", F.when(kind == F.lit("sov_keyword_subscription"), F.col("updated_date")).otherwise(stamped_day)
    ).where(F.col("day").between(date_lit(first), date_lit(last)))
    return resource_metrics(rows)


def resource_metrics(rows: DataFrame) -> DataFrame:
    """The organization resource counts per ``day`` and organization, for rows that carry their day."""
    kind = F.col("resource_type")
    is_task = kind == F.lit("automation_task")
    is_seller = (kind == F.lit("seller_central_integration")) & F.col("seller_central_account_id").isNotNull()
    is_keyword = kind == F.lit("sov_keyword_subscription")
    is_non_free = is_keyword & F.col("downstream_managed").eqNullSafe(False)
    state = F.col("subscription_state")
    enabled = F.col("enabled_int") == 1

    def counted(name: str, condition: Column) -> Column:
        return F.count_if(F.coalesce(condition, F.lit(False))).alias(name)

    aggregated = rows.groupBy("day", "organization_id").agg(
        counted("_tasks", is_task), counted("_sellers", is_seller), counted("_keywords", is_keyword),
        counted("_non_free", is_non_free),
        counted("_rulebooks", kind == F.lit("rulebook")), counted("_dashboards", kind == F.lit("dashboard")),
        counted("enabled_automations", is_task & enabled),
        *[counted(f"enabled_{c}_automations", is_task & enabled & (F.col("capability_id") == F.lit(c))) for c in CAPABILITIES],
        counted("seller_central_accounts", is_seller & (F.col("integration_type") == F.lit("seller_central"))),
        counted("vendor_central_accounts", is_seller & (F.col("integration_type") == F.lit("vendor_central"))),
        F.count_distinct(F.when(is_seller, F.coalesce(F.col("country"), F.col("region")))).alias("spapi_marketplaces"),
        counted("sov_keywords_enabled", is_keyword & (state == F.lit("enabled"))),
        counted("sov_keywords_disabled", is_keyword & (state != F.lit("enabled"))),
        counted("non_free_sov_keywords_enabled", is_non_free & (state == F.lit("enabled"))),
        counted("non_free_sov_keywords_disabled", is_non_free & (state != F.lit("enabled"))),
    )
    present = {
        "_tasks": ["enabled_automations", *[f"enabled_{c}_automations" for c in CAPABILITIES]],
        "_sellers": ["seller_central_accounts", "vendor_central_accounts", "spapi_marketplaces"],
        "_keywords": ["sov_keywords_enabled", "sov_keywords_disabled"],
        "_non_free": ["non_free_sov_keywords_enabled", "non_free_sov_keywords_disabled"],
    }
    columns = [F.col("day"), F.col("organization_id")]
    for guard, names in present.items():
        columns += [F.when(F.col(guard) > 0, F.col(n)).alias(n) for n in names]
    columns += [
        F.when(F.col("_rulebooks") > 0, F.col("_rulebooks")).alias("rulebooks"),
        F.when(F.col("_dashboards") > 0, F.col("_dashboards")).alias("dashboards"),
    ]
    return aggregated.select(*columns)
