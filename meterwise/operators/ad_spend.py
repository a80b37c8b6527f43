"""Advertising spend per billing entity, converted to one currency.

A billing entity is an organization's agency, or the organization itself when it has none; only
one level is followed. An entity *reaches* a campaign when one of its organizations holds an
active integration with an active, selected link to the campaign's profile. A campaign counts
once per entity, and in full for every entity that reaches it, so totals across entities can
exceed real spend. Facts convert at the exact day's rate; a fact without a rate is dropped, and a
rate listed twice counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.periods import as_date, bounded_broadcast, date_lit, day_spine, ts_lit

#: Currency every bill is converted into unless told otherwise.
DEFAULT_CURRENCY = "USD"

SALES = "attributed_sales_14_day__sum"
COST = "cost__sum"


def qualifying_links(account_integration: DataFrame, account_integration_profiles: DataFrame) -> DataFrame:
    """Link rows with status and selected status exactly 'active' on an integration with active_int = 1.

    Rows are not deduplicated: ``organization_id, profile_id, link_updated_at,
    integration_created_at`` per link row.
    """
    integrations = account_integration.where(F.col("active_int") == 1).select(
        F.col("id").alias("account_integration_id"), "organization_id", F.col("created_at").alias("integration_created_at")
    )
    links = account_integration_profiles.where(
        (F.col("status") == F.lit("active")) & (F.col("selected_status") == F.lit("active"))
    ).select("account_integration_id", "profile_id", F.col("updated_at").alias("link_updated_at"))
    return links.join(integrations, "account_integration_id", "inner").select(
        "organization_id", "profile_id", "link_updated_at", "integration_created_at"
    )


def active_org_profiles(account_integration: DataFrame, account_integration_profiles: DataFrame) -> DataFrame:
    """Distinct (organization_id, profile_id) connected through qualifying links."""
    return qualifying_links(account_integration, account_integration_profiles).select(
        "organization_id", "profile_id"
    ).distinct()


def duplicated_profile_links(account_integration: DataFrame, account_integration_profiles: DataFrame) -> DataFrame:
    """Organization and profile pairs with more than one qualifying link row (repeats included)."""
    return (
        qualifying_links(account_integration, account_integration_profiles)
        .groupBy("organization_id", "profile_id")
        .agg(F.count(F.lit(1)).alias("links"))
        .where(F.col("links") > 1)
    )


def billing_entity_resolve(organization: DataFrame) -> DataFrame:
    """Each organization with the organization billed for it: ``coalesce(agency_id, id)``.

    Exactly one level; an organization whose agency matches no row is absent. The agency side is
    keyed by its unique id, so a large agency billing many tenants is a skewed but one-to-one
    probe that adaptive execution splits.
    """
    org = organization.select(
        F.col("id").alias("organization_id"),
        F.coalesce(F.col("agency_id"), F.col("id")).alias("billing_entity_id"),
    )
    entity = organization.select(
        F.col("id").alias("billing_entity_id"),
        F.col("name").alias("billing_entity_name"),
        F.col("locked").alias("billing_entity_locked"),
        F.col("enabled").alias("billing_entity_enabled"),
        F.col("salesforce_id").alias("billing_entity_salesforce_id"),
    )
    return org.join(entity, "billing_entity_id", "inner").select(
        "organization_id", "billing_entity_id", "billing_entity_name", "billing_entity_locked",
        "billing_entity_enabled", "billing_entity_salesforce_id",
    )


def dangling_agency_orgs(organization: DataFrame) -> DataFrame:
    """Organizations whose agency_id is set but names no organization."""
    ids = organization.select(F.col("id").alias("agency_id"))
    return organization.where(F.col("agency_id").isNotNull()).join(ids, "agency_id", "left_anti").select(
        "id", "name", "agency_id"
    )


def campaigns(ad_entity: DataFrame) -> DataFrame:
    return ad_entity.where(F.col("entity_type") == F.lit("campaign"))


def entity_campaigns(organization: DataFrame, account_integration: DataFrame, account_integration_profiles: DataFrame, ad_entity: DataFrame) -> DataFrame:
    """Distinct (billing_entity_id, campaign_id) under the reach rule; no dates involved."""
    entities = billing_entity_resolve(organization).select("organization_id", "billing_entity_id")
    entity_profiles = (
        active_org_profiles(account_integration, account_integration_profiles)
        .join(entities, "organization_id", "inner")
        .select("billing_entity_id", "profile_id")
        .distinct()
    )
    camp = campaigns(ad_entity).select(F.col("id").alias("campaign_id"), "profile_id")
    return entity_profiles.join(camp, "profile_id", "inner").select("billing_entity_id", "campaign_id").distinct()


def shared_campaign_entities(organization: DataFrame, account_integration: DataFrame, account_integration_profiles: DataFrame, ad_entity: DataFrame) -> DataFrame:
    """Campaigns reached by two or more billing entities, each of which bills it in full."""
    reach = entity_campaigns(organization, account_integration, account_integration_profiles, ad_entity)
    return reach.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("entities")).where(F.col("entities") > 1)


def entity_attributes(organization: DataFrame) -> DataFrame:
    return organization.select(
        F.col("id").alias("billing_entity_id"),
        F.col("name").alias("billing_entity_name"),
        F.col("locked").alias("billing_entity_locked"),
    )


def calendar_days(calendar: DataFrame, start, end) -> DataFrame:
    """Dates of ``[start, end]`` present in ``calendar`` (its date is unique, so at most one row per day)."""
    return calendar.where(F.col("date").between(date_lit(start), date_lit(end))).select(F.col("date").alias("day"))


def calendar_missing_days(spark, calendar: DataFrame, start, end) -> DataFrame:
    """Days of ``[start, end]`` absent from the calendar; the billing report has no rows on them."""
    return day_spine(spark, start, end).join(calendar_days(calendar, start, end), "day", "left_anti")


def days_array(start, end):
    """Array of the dates of ``[start, end]``; empty when start > end (``sequence`` would fail)."""
    if as_date(start) > as_date(end):
        return F.array().cast("array<date>")
    return F.sequence(date_lit(start), date_lit(end), F.expr("INTERVAL 1 DAY"))


def entity_campaign_days(organization: DataFrame, account_integration: DataFrame, account_integration_profiles: DataFrame, ad_entity: DataFrame, calendar: DataFrame, start, end) -> DataFrame:
    """Every reached campaign of every billing entity on every calendar day of ``[start, end]``.

    Days are generated per row and then restricted to the calendar, which a range of days bounds,
    so the calendar side is broadcast.
    """
    reach = entity_campaigns(organization, account_integration, account_integration_profiles, ad_entity)
    days = F.broadcast(calendar_days(calendar, start, end))
    return (
        reach.join(entity_attributes(organization), "billing_entity_id", "inner")
        .withColumn("day", F.explode(days_array(start, end)))
        .join(days, "day", "left_semi")
        .select("billing_entity_id", "billing_entity_name", "billing_entity_locked", "day", "campaign_id")
    )


def rates_into(currency_conversion: DataFrame, start, end, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Rates of ``[start, end]`` into ``currency``: one row per listed rate, duplicates kept."""
    return currency_conversion.where(
        (F.col("to_currency_id") == F.lit(currency)) & F.col("date").between(date_lit(start), date_lit(end))
    ).select(
        F.col("date").alias("report_date"), F.col("from_currency_id").alias("currency_code_id"), "rate"
    )


def _facts_in(campaign_fact: DataFrame, start, end) -> DataFrame:
    return campaign_fact.where(F.col("report_date").between(date_lit(start), date_lit(end)))


#: Most rate rows broadcast to every task: a decade of days in 250 currencies, listed twice.
MAX_BROADCAST_RATES = 2_000_000


def rates_for_join(currency_conversion: DataFrame, start, end, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """The range's rates, broadcast after checking their count (shuffle-joined beyond the limit)."""
    return bounded_broadcast(rates_into(currency_conversion, start, end, currency), MAX_BROADCAST_RATES)


def converted_fact_rows(campaign_fact: DataFrame, currency_conversion: DataFrame, start, end, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Fact rows of the range paired with each of their day's rates (a fact without a rate drops).

    The fact side, the largest table, is never shuffled for this join when the rates broadcast.
    """
    rates = rates_for_join(currency_conversion, start, end, currency)
    return _facts_in(campaign_fact, start, end).join(rates, ["report_date", "currency_code_id"], "inner").select(
        "report_date", "campaign_id",
        (F.col("combined_attributed_sales_14_day") * F.col("rate")).alias("sales_converted"),
        (F.col("cost") * F.col("rate")).alias("cost_converted"),
    )


def campaign_facts_usd(campaign_fact: DataFrame, currency_conversion: DataFrame, start, end, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Converted sales and cost per (report_date, campaign_id), exact decimals, never rounded.

    Aggregated map-side before any shuffle, so a campaign holding a large share of the facts is
    reduced in every task first.
    """
    pairs = converted_fact_rows(campaign_fact, currency_conversion, start, end, currency)
    return pairs.groupBy("report_date", "campaign_id").agg(
        F.sum("sales_converted").alias(SALES), F.sum("cost_converted").alias(COST)
    )


def _entity_day_sums(reach: DataFrame, facts_usd: DataFrame) -> DataFrame:
    return (
        facts_usd.join(reach, "campaign_id", "inner")
        .groupBy("billing_entity_id", F.col("report_date").alias("report_date_day"))
        .agg(F.sum(SALES).alias(SALES), F.sum(COST).alias(COST))
    )


def entity_day_rollup(organization: DataFrame, account_integration: DataFrame, account_integration_profiles: DataFrame, ad_entity: DataFrame, campaign_fact: DataFrame, currency_conversion: DataFrame, calendar: DataFrame, start, end, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Converted sums per billing entity and calendar day, before dropping inactive days.

    One row per entity that reaches any campaign and calendar day of the range. Sums come from
    joining the per-campaign facts to the entity's campaigns, which never materializes
    entity x campaign x day; a day without facts has NULL sums.
    """
    reach = entity_campaigns(organization, account_integration, account_integration_profiles, ad_entity)
    sums = _entity_day_sums(reach, campaign_facts_usd(campaign_fact, currency_conversion, start, end, currency))
    entities = reach.select("billing_entity_id").distinct().join(entity_attributes(organization), "billing_entity_id", "inner")
    days = F.broadcast(calendar_days(calendar, start, end).withColumnRenamed("day", "report_date_day"))
    grid = entities.withColumn("report_date_day", F.explode(days_array(start, end))).join(days, "report_date_day", "left_semi")
    return grid.join(sums, ["billing_entity_id", "report_date_day"], "left").select(
        "billing_entity_id", "billing_entity_name", "billing_entity_locked", "report_date_day", SALES, COST
    )


def active_entity_days(rollup: DataFrame) -> DataFrame:
    """Rows with sales > 0 or cost > 0; the other sum may be zero, negative or NULL."""
    return rollup.where((F.col(SALES) > 0) | (F.col(COST) > 0))


def billing_entity_ad_daily(organization: DataFrame, account_integration: DataFrame, account_integration_profiles: DataFrame, ad_entity: DataFrame, campaign_fact: DataFrame, currency_conversion: DataFrame, calendar: DataFrame, start, end, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Daily converted sales and cost per billing entity, on calendar days with sales or spend.

    Equivalent to filtering :func:`entity_day_rollup`, but joins the facts straight to the reached
    campaigns: rows whose campaigns have no facts are never built, since they cannot pass the
    filter.
    """
    facts_usd = campaign_facts_usd(campaign_fact, currency_conversion, start, end, currency)
    return billing_rows_from_facts(organization, account_integration, account_integration_profiles, ad_entity, calendar, facts_usd, start, end)


def billing_rows_from_facts(organization: DataFrame, account_integration: DataFrame, account_integration_profiles: DataFrame, ad_entity: DataFrame, calendar: DataFrame, facts_usd: DataFrame, start, end) -> DataFrame:
    """The daily billing rows from converted per-campaign sums (:func:`campaign_facts_usd`)."""
    reach = entity_campaigns(organization, account_integration, account_integration_profiles, ad_entity)
    sums = _entity_day_sums(reach, facts_usd.where(F.col("report_date").between(date_lit(start), date_lit(end))))
    days = F.broadcast(calendar_days(calendar, start, end).withColumnRenamed("day", "report_date_day"))
    active = active_entity_days(sums.join(days, "report_date_day", "left_semi"))
    return active.join(entity_attributes(organization), "billing_entity_id", "inner").select(
        "billing_entity_id", "billing_entity_name", "billing_entity_locked", "report_date_day", SALES, COST
    )


def agency_client_statement(organization: DataFrame, account_integration: DataFrame, account_integration_profiles: DataFrame, ad_entity: DataFrame, campaign_fact: DataFrame, currency_conversion: DataFrame, calendar: DataFrame, start, end, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """What each client organization adds to its billing entity's figures, by month.

    Only days on which the entity is billed count. Campaigns that several clients of an entity reach
    are listed apart, in full for each of them, so an entity's bill is all clients' own sums plus each
    shared campaign once. Facts are summed by entity, campaign and month before clients are attached.
    """
    facts_usd = campaign_facts_usd(campaign_fact, currency_conversion, start, end, currency)
    billed = billing_rows_from_facts(
        organization, account_integration, account_integration_profiles, ad_entity, calendar, facts_usd, start, end
    ).select("billing_entity_id", F.col("report_date_day").alias("report_date"))
    clients = (
        active_org_profiles(account_integration, account_integration_profiles)
        .join(billing_entity_resolve(organization).select("organization_id", "billing_entity_id"), "organization_id")
        .join(campaigns(ad_entity).select(F.col("id").alias("campaign_id"), "profile_id"), "profile_id")
        .select("billing_entity_id", "organization_id", "campaign_id").distinct()
    )
    reach = clients.groupBy("billing_entity_id", "campaign_id").agg((F.count(F.lit(1)) > 1).alias("shared"))
    monthly = (
        facts_usd.join(reach, "campaign_id").join(billed, ["billing_entity_id", "report_date"], "left_semi")
        .groupBy("billing_entity_id", "campaign_id", "shared", F.trunc("report_date", "month").alias("month"))
        .agg(F.sum(SALES).alias("sales"), F.sum(COST).alias("cost"))
    )
    sums = [
        F.sum(F.when(F.col("shared") == F.lit(shared), F.col(amount))).alias(f"{kind}_{amount}")
        for kind, shared in (("own", False), ("shared", True)) for amount in ("sales", "cost")
    ]
    return monthly.join(clients, ["billing_entity_id", "campaign_id"]).groupBy("billing_entity_id", "organization_id", "month").agg(*sums)


def billing_entity_ad_adjustments(organization: DataFrame, account_integration: DataFrame, account_integration_profiles: DataFrame, ad_entity: DataFrame, campaign_fact: DataFrame, currency_conversion: DataFrame, calendar: DataFrame, start, end, cutoff, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """How facts loaded after ``cutoff`` changed each billing entity's daily figures.

    Both sides of the comparison are sums over one pass of the facts: ``before`` takes those loaded
    by the cutoff (or at an unknown time), ``after`` takes all. A side whose sums are not above zero
    has no row in the daily report, so its figures are NULL. Changes take NULL as zero.
    """
    rates = rates_for_join(currency_conversion, start, end, currency)
    early = F.col("loaded_at").isNull() | (F.col("loaded_at") <= ts_lit(cutoff))
    amounts = {"sales": F.col("combined_attributed_sales_14_day") * F.col("rate"), "cost": F.col("cost") * F.col("rate")}
    sums = [F.sum(F.when(early, value)).alias(f"{name}_before") for name, value in amounts.items()]
    sums += [F.sum(value).alias(f"{name}_after") for name, value in amounts.items()]
    facts = _facts_in(campaign_fact, start, end).join(rates, ["report_date", "currency_code_id"], "inner")
    per_campaign = facts.groupBy("campaign_id", F.col("report_date").alias("report_date_day")).agg(*sums)

    figures = ["sales_before", "cost_before", "sales_after", "cost_after"]
    reach = entity_campaigns(organization, account_integration, account_integration_profiles, ad_entity)
    days = F.broadcast(calendar_days(calendar, start, end).withColumnRenamed("day", "report_date_day"))
    totals = (
        per_campaign.join(days, "report_date_day", "left_semi").join(reach, "campaign_id", "inner")
        .groupBy("billing_entity_id", "report_date_day").agg(*[F.sum(c).alias(c) for c in figures])
    )
    billed = {side: (F.col(f"sales_{side}") > 0) | (F.col(f"cost_{side}") > 0) for side in ("before", "after")}
    reported = totals.select(
        "billing_entity_id", "report_date_day", *[F.when(billed[c.split("_")[1]], F.col(c)).alias(c) for c in figures]
    )

    def number(column: str):
        # One digit less than the sums, so that the difference keeps all eight decimals.
        return F.coalesce(F.col(column), F.lit(0)).cast("decimal(37,8)")

    changed = ~F.col("sales_before").eqNullSafe(F.col("sales_after")) | ~F.col("cost_before").eqNullSafe(F.col("cost_after"))
    return reported.where(changed).select(
        "*", *[(number(f"{name}_after") - number(f"{name}_before")).alias(f"{name}_change") for name in amounts]
    )


def latest_rates(currency_conversion: DataFrame, start, end, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """One rate per day of ``[start, end]`` and currency: the day's lowest, or else the last earlier day's.

    Rates are first reduced to one per date, so a currency's window holds no more rows than dates.
    """
    listed = (
        currency_conversion.where((F.col("to_currency_id") == F.lit(currency)) & (F.col("date") <= date_lit(end)))
        .groupBy(F.col("from_currency_id").alias("currency_code_id"), "date").agg(F.min("rate").alias("rate"))
    )
    following = F.lead("date").over(Window.partitionBy("currency_code_id").orderBy("date"))
    first = F.greatest(F.col("date"), date_lit(start))
    last = F.coalesce(F.date_sub("following", 1), date_lit(end))
    days = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 DAY")))
    return listed.withColumn("following", following).select(F.explode(days).alias("report_date"), "currency_code_id", "rate")


def corrected_campaign_facts(campaign_fact: DataFrame, currency_conversion: DataFrame, start, end, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Converted sums per campaign and day in which each fact counts once, as last delivered.

    Of the rows of one (campaign, ad group, day), only those loaded last count: copies once, rows
    that differ all. They are summed per load first, so the last load is a plain maximum that
    reduces before the shuffle. A fact whose currency has no rate by that day adds nothing.
    """
    rates = bounded_broadcast(latest_rates(currency_conversion, start, end, currency), MAX_BROADCAST_RATES)
    rated = _facts_in(campaign_fact, start, end).distinct().join(rates, ["report_date", "currency_code_id"], "left")
    loads = rated.groupBy("report_date", "campaign_id", "ad_group_id", "loaded_at").agg(
        F.sum(F.col("combined_attributed_sales_14_day") * F.col("rate")).alias(SALES),
        F.sum(F.col("cost") * F.col("rate")).alias(COST),
    )
    # Structs compare by their first field, where NULL comes first; no two loads of a key share it.
    latest = loads.groupBy("report_date", "campaign_id", "ad_group_id").agg(
        F.max(F.struct("loaded_at", SALES, COST)).alias("last")
    )
    return latest.groupBy("report_date", "campaign_id").agg(
        F.sum(f"last.{SALES}").alias(SALES), F.sum(f"last.{COST}").alias(COST)
    )


def billing_entity_ad_corrected(organization: DataFrame, account_integration: DataFrame, account_integration_profiles: DataFrame, ad_entity: DataFrame, campaign_fact: DataFrame, currency_conversion: DataFrame, calendar: DataFrame, start, end, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """The daily report's figures beside those free of repeated facts and of rate and calendar faults."""
    reported = billing_entity_ad_daily(
        organization, account_integration, account_integration_profiles, ad_entity, campaign_fact, currency_conversion, calendar, start, end, currency
    ).select("billing_entity_id", "report_date_day", F.col(SALES).alias("reported_sales"), F.col(COST).alias("reported_cost"), F.lit(True).alias("reported"))
    reach = entity_campaigns(organization, account_integration, account_integration_profiles, ad_entity)
    corrected = _entity_day_sums(reach, corrected_campaign_facts(campaign_fact, currency_conversion, start, end, currency)).select(
        "billing_entity_id", "report_date_day", F.col(SALES).alias("corrected_sales"), F.col(COST).alias("corrected_cost")
    )
    both = reported.join(corrected, ["billing_entity_id", "report_date_day"], "full")
    return both.where(F.col("reported") | (F.col("corrected_sales") > 0) | (F.col("corrected_cost") > 0)).drop("reported")


def reached_campaign_ids(organization: DataFrame, account_integration: DataFrame, account_integration_profiles: DataFrame, ad_entity: DataFrame) -> DataFrame:
    return entity_campaigns(organization, account_integration, account_integration_profiles, ad_entity).select("campaign_id").distinct()


def unattributed_campaign_spend(organization: DataFrame, account_integration: DataFrame, account_integration_profiles: DataFrame, ad_entity: DataFrame, campaign_fact: DataFrame, currency_conversion: DataFrame, start, end, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Per day, facts on campaigns no billing entity reaches, which therefore appear on no bill."""
    # A day's rates of a currency add up, since a fact counts once for each of them.
    rates = rates_into(currency_conversion, start, end, currency).groupBy("report_date", "currency_code_id").agg(F.sum("rate").cast("decimal(18,6)").alias("rate"))
    rated = _facts_in(campaign_fact, start, end).join(bounded_broadcast(rates, MAX_BROADCAST_RATES), ["report_date", "currency_code_id"], "left")
    per_campaign = rated.groupBy("report_date", "campaign_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum(F.col("combined_attributed_sales_14_day") * F.col("rate")).alias(SALES),
        F.sum(F.col("cost") * F.col("rate")).alias(COST),
    )
    reached = reached_campaign_ids(organization, account_integration, account_integration_profiles, ad_entity)
    return per_campaign.join(reached, "campaign_id", "left_anti").groupBy("report_date").agg(
        F.sum("fact_rows").alias("fact_rows"), F.count(F.lit(1)).alias("campaigns"),
        F.sum(SALES).alias(SALES), F.sum(COST).alias(COST),
    )


def facts_without_rate(campaign_fact: DataFrame, currency_conversion: DataFrame, start, end, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Fact rows the billing report drops because their day and currency have no rate."""
    keys = bounded_broadcast(rates_into(currency_conversion, start, end, currency).select("report_date", "currency_code_id").distinct(), MAX_BROADCAST_RATES)
    missing = _facts_in(campaign_fact, start, end).join(keys, ["report_date", "currency_code_id"], "left_anti")
    return missing.groupBy("report_date", "currency_code_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("combined_attributed_sales_14_day").alias("sales_native"),
        F.sum("cost").alias("cost_native"),
    )


def duplicate_rate_keys(currency_conversion: DataFrame) -> DataFrame:
    """Rate keys (date, from, to) listed more than once, with the spread of their rates."""
    return (
        currency_conversion.groupBy("date", "from_currency_id", "to_currency_id")
        .agg(F.count(F.lit(1)).alias("rate_rows"), F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"))
        .where(F.col("rate_rows") > 1)
    )


def fact_restatements(campaign_fact: DataFrame) -> DataFrame:
    """(campaign, ad group, day) keys delivered more than once, as copies or restated figures.

    Two aggregations: first per distinct row (all columns, NULLs equal, reduced map-side), then per
    key, so no key's rows are ever collected in one place.
    """
    keys = ["campaign_id", "ad_group_id", "report_date"]
    per_row = campaign_fact.groupBy(*campaign_fact.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(*keys)
        .agg(
            F.sum("_copies").alias("fact_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("fact_rows") > 1)
    )
