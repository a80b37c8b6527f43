"""Who an organization is over time, what it may do, and which others belong to the same customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.groups import linked_groups
from meterwise.functions.periods import date_lit
from meterwise.operators.ad_spend import active_org_profiles

#: What the organization history records.
DATED = ("agency_id", "enabled", "locked", "asin_cap", "sov_keyword_cap", "ad_account_cap", "dashboard_cap", "user_cap")


def linked_organizations(organization: DataFrame, account_integration: DataFrame, account_integration_profiles: DataFrame) -> DataFrame:
    """Organizations that share an active advertising profile or a customer-relationship id, in groups.

    Chains of any length connect. Each organization is linked to the smallest one with the same
    profile or id, so a profile shared by many gives as many links, not all pairs. Ids are compared as
    stored; blank ones link nothing. Organizations without a partner are left out.
    """
    ids = organization.select(F.col("id").alias("organization_id"))
    profiles = active_org_profiles(account_integration, account_integration_profiles).join(ids, "organization_id", "left_semi")
    customers = organization.where(F.col("salesforce_id").rlike(r"\S")).select(F.col("id").alias("organization_id"), "salesforce_id")

    def links(shared: DataFrame, key: str) -> DataFrame:
        smallest = shared.groupBy(key).agg(F.min("organization_id").alias("smallest"), F.count(F.lit(1)).alias("sharing"))
        return shared.join(smallest.where("sharing > 1"), key).select("organization_id", "smallest")

    both = links(profiles.where("profile_id is not null"), "profile_id").unionByName(links(customers, "salesforce_id"))
    groups = linked_groups(both, "organization_id", "smallest")
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "root").select(F.col("node").alias("organization_id"), F.col("root").alias("group_id"), "group_size")


def organization_access_review(organization: DataFrame, permission_grant: DataFrame, organization_group_members: DataFrame) -> DataFrame:
    """The permissions each organization holds itself or through groups, beside what reports credit it with.

    ``direct`` tells of a grant to the organization, ``groups`` counts its groups with such a grant,
    and ``reported`` is how the usage reports see it: they take the id of any grant, also a group's,
    for an organization's. Repeated grants and memberships count once.
    """
    grants = permission_grant.where("codename is not null and grantee_id is not null").select("grantee_kind", "grantee_id", "codename").distinct()
    by_id = grants.select(
        F.col("grantee_id").alias("organization_id"), "codename",
        F.coalesce(F.col("grantee_kind") == F.lit("organization"), F.lit(False)).alias("direct"),
        F.lit(0).cast("bigint").alias("groups"), F.lit(True).alias("reported"),
    )
    members = organization_group_members.select("group_id", "organization_id").distinct()
    through_groups = (
        grants.where(F.col("grantee_kind") == F.lit("group")).withColumnRenamed("grantee_id", "group_id").join(members, "group_id")
        .groupBy("organization_id", "codename").agg(F.count(F.lit(1)).alias("groups"))
        .select("organization_id", "codename", F.lit(False).alias("direct"), "groups", F.lit(False).alias("reported"))
    )
    held = by_id.unionByName(through_groups).groupBy("organization_id", "codename").agg(
        F.max("direct").alias("direct"), F.sum("groups").alias("groups"), F.max("reported").alias("reported")
    )
    return held.join(organization.select(F.col("id").alias("organization_id")), "organization_id", "left_semi")


def organization_history_update(organization: DataFrame, organization_history: DataFrame, today) -> DataFrame:
    """The history with a row for ``today`` for every organization that changed since its latest row.

    An organization without a row up to today counts as changed. A row that it already has for today
    is replaced. All other rows stay, copies once, so a second run on the same day changes nothing.
    """
    history = organization_history.select("organization_id", "valid_from", *DATED).distinct()
    day = date_lit(today)
    latest = history.where(F.col("valid_from") <= day).groupBy("organization_id").agg(F.max(F.struct("valid_from", *DATED)).alias("latest"))
    current = organization.select(F.col("id").alias("organization_id"), day.alias("valid_from"), *DATED)
    same = F.col("latest").isNotNull()
    for name in DATED:
        same = same & F.col(name).eqNullSafe(F.col(f"latest.{name}"))
    changed = current.join(latest, "organization_id", "left").where(~same).drop("latest")
    return history.join(changed.select("organization_id", "valid_from"), ["organization_id", "valid_from"], "left_anti").unionByName(changed)


def organization_states(organization: DataFrame, organization_history: DataFrame, start, end) -> DataFrame:
    """Each organization's attributes over the days of ``[start, end]``, one row per stretch without a change.

    A day takes the latest history row up to it, and the organization's own values before the first one.
    ``first`` and ``last`` are dates. History of unknown organizations is ignored; should one have several
    rows for a day, the largest counts.
    """
    begins, ends = date_lit(start), date_lit(end)
    own = organization.select(F.col("id").alias("organization_id"), F.make_date(F.lit(1), F.lit(1), F.lit(1)).alias("valid_from"), F.struct(*DATED).alias("state"))
    recorded = (
        organization_history.where(F.col("valid_from") <= ends)
        .groupBy("organization_id", "valid_from").agg(F.max(F.struct(*DATED)).alias("state"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("organization_id").orderBy("valid_from"))
    stretches = own.unionByName(recorded).select(
        "organization_id", "state", F.greatest("valid_from", begins).alias("first"), F.coalesce(F.date_sub(following, 1), ends).alias("last")
    ).where("first <= last")
    names = organization.select(F.col("id").alias("organization_id"), "name", "salesforce_id")
    return stretches.join(names, "organization_id").select("organization_id", "name", "salesforce_id", "state.*", "first", "last")


def billed_states(states: DataFrame) -> DataFrame:
    """States of organizations with those of whoever is billed for them, in stretches in which neither changes.

    ``states`` are those of :func:`organization_states`. Days on which the agency names no organization are left out.
    """
    entity = states.select(
        F.col("organization_id").alias("billing_entity_id"), F.col("name").alias("billing_entity_name"),
        F.col("locked").alias("billing_entity_locked"), F.col("enabled").alias("billing_entity_enabled"),
        F.col("salesforce_id").alias("billing_entity_salesforce_id"),
        F.col("first").alias("entity_first"), F.col("last").alias("entity_last"),
    )
    own = states.withColumn("billing_entity_id", F.coalesce("agency_id", "organization_id")).drop("name", "salesforce_id", "agency_id")
    both = own.join(entity, "billing_entity_id").where("first <= entity_last and entity_first <= last")
    return both.withColumns({"first": F.greatest("first", "entity_first"), "last": F.least("last", "entity_last")}).drop("entity_first", "entity_last")
