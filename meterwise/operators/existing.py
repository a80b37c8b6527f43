"""Resource counts of what exists on each day, beside those that the daily snapshot reports.

The snapshot counts rows last changed at a day's midnight, so its figures jump from day to day.
These count every row created by the end of the day, and so never fall.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.periods import date_lit
from meterwise.operators import resources
from meterwise.operators.ad_spend import qualifying_links

_KEYS = ["organization_id", "day"]


def _long(df: DataFrame, value: str) -> DataFrame:
    """One row per organization, day and measure that has a value."""
    names = [name for name in df.columns if name not in _KEYS]
    return df.select(*_KEYS, *names).unpivot(_KEYS, names, "measure", value).where(F.col(value).isNotNull())


def _first_seen(rows: DataFrame, thing: str, measure: str) -> DataFrame:
    """How many different things each organization gains per day; a NULL thing adds 0."""
    first = rows.groupBy("organization_id", thing).agg(F.min("day").alias("day"))
    return first.groupBy(*_KEYS).agg(F.count(thing).alias(measure))


def _days(first: Column, last: Column) -> Column:
    return F.explode(F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 DAY"))))


def existing_changes(
    organization_members: DataFrame, account_integration: DataFrame, account_integration_profiles: DataFrame,
    ad_entity: DataFrame, org_resource: DataFrame, start, end,
) -> DataFrame:
    """By how much each measure grows per organization and day; growth before ``start`` counts on it.

    Campaigns are counted per profile and day before they meet the links, so no row is made per link
    and campaign.
    """

    def created(df: DataFrame, column: str) -> DataFrame:
        day = F.to_date(column)
        return df.where(day <= date_lit(end)).withColumn("day", F.greatest(day, date_lit(start)))

    owned = created(org_resource, "created_at")
    sellers = owned.where((F.col("resource_type") == "seller_central_integration") & F.col("seller_central_account_id").isNotNull())
    links = created(qualifying_links(account_integration, account_integration_profiles), "integration_created_at")
    links = links.groupBy("organization_id", "profile_id", F.col("day").alias("linked")).agg(F.count(F.lit(1)).alias("links"))
    entities = created(ad_entity, "created_at").withColumnRenamed("day", "made")
    met = F.greatest("linked", "made")
    campaigns = (
        entities.where(F.col("entity_type") == "campaign")
        .groupBy("profile_id", "country_code", "made").agg(F.count(F.lit(1)).alias("campaigns"))
        .join(links, "profile_id").withColumn("day", met)
    )
    advertisers = (
        entities.where(F.col("entity_type") == "dsp_advertiser").select("profile_id", F.col("id").alias("advertiser_id"), "made")
        .join(links, "profile_id").withColumn("day", met)
    )
    parts = [
        resources.resource_metrics(owned).drop("spapi_marketplaces"),
        _first_seen(sellers.withColumn("market", F.coalesce("country", "region")), "market", "spapi_marketplaces"),
        created(account_integration, "created_at").groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("advertising_integrations")),
        created(organization_members, "joined_at").groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("org_members")),
        campaigns.groupBy(*_KEYS).agg(F.sum(F.col("links") * F.col("campaigns")).alias("advertising_campaigns")),
        _first_seen(campaigns, "profile_id", "advertising_accounts"),
        _first_seen(campaigns, "country_code", "advertising_marketplaces"),
        _first_seen(advertisers, "profile_id", "dsp_advertising_accounts"),
        _first_seen(advertisers, "advertiser_id", "dsp_advertisers"),
    ]
    return reduce(DataFrame.unionByName, [_long(part, "gained") for part in parts])


def resources_existing_daily(
    organization_members: DataFrame, account_integration: DataFrame, account_integration_profiles: DataFrame,
    ad_entity: DataFrame, org_resource: DataFrame, start, end,
) -> DataFrame:
    """Per day, organization and measure: the count of what exists, and the count the snapshot reports.

    Either is NULL where it has no rows to count. Links between integrations and profiles carry no
    creation time and always exist; other rows without one never do.
    """
    ads = (account_integration, account_integration_profiles, ad_entity)
    growth = existing_changes(organization_members, *ads, org_resource, start, end)
    history = Window.partitionBy("organization_id", "measure").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(history), 1), date_lit(end))
    existing = growth.select(
        "organization_id", "measure", F.col("day").alias("since"), until.alias("until"), F.sum("gained").over(history).alias("existing_count")
    ).withColumn("day", _days(F.col("since"), F.col("until"))).drop("since", "until")

    dated = [
        resources.integration_counts(account_integration, start, end),
        resources.ad_account_counts(*ads, start, end),
        resources.org_resource_daily_metrics(org_resource, start, end),
    ]
    undated = [resources.member_counts(organization_members), resources.dsp_counts(*ads)]
    daily = dated + [df.withColumn("day", _days(date_lit(start), date_lit(end))) for df in undated]
    reported = reduce(DataFrame.unionByName, [_long(df, "snapshot_count") for df in daily])
    return existing.unionByName(reported, allowMissingColumns=True).groupBy("day", "organization_id", "measure").agg(
        F.max("existing_count").alias("existing_count"), F.max("snapshot_count").alias("snapshot_count")
    )
