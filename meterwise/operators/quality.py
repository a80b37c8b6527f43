"""Data-quality checks over the raw tables: anomalies in the version history and dangling keys.

Each check reads whole tables and reports counts or offending rows; none changes what the
reports compute.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ASCII white space, as trimmed from both ends of a product id.
_EDGE_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def segment_version_anomalies(segment_version: DataFrame, segment: DataFrame) -> DataFrame:
    """One row per (version row, issue): null, untrimmed or lower-case product ids, validity that
    ends before it starts, and versions of unknown segments. Repeated rows repeat."""
    known = segment.select(F.col("id").alias("segment_id")).distinct().withColumn("_known", F.lit(True))
    rows = segment_version.join(known, "segment_id", "left")
    product = F.col("product_id")
    issues = F.array(
        F.when(product.isNull(), F.lit("null_product")),
        F.when(product != F.regexp_replace(product, _EDGE_SPACE, ""), F.lit("untrimmed_product")),
        F.when(product.rlike("[a-z]"), F.lit("lowercase_product")),
        F.when(F.col("inactive_at") < F.col("created_at"), F.lit("ends_before_start")),
        F.when(F.col("_known").isNull(), F.lit("unknown_segment")),
    )
    return rows.select(
        "version_id", "segment_id", "product_id", "created_at", "inactive_at",
        F.explode(F.filter(issues, lambda issue: issue.isNotNull())).alias("issue"),
    )


def _orphans(relation: str, child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    # Counting per child value first collapses the child side to its distinct values before the
    # join, so even the fact table contributes one row per campaign id to the shuffle.
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(key).alias("_value")).where(F.col("_value").isNotNull()).distinct().withColumn("_found", F.lit(True))
    joined = values.join(parents, "_value", "left")
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
    ).select(F.lit(relation).alias("relation"), "rows", "orphan_rows")


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each reference between tables, the child rows with a value and those matching nothing."""
    t = tables
    checks = [
        ("organization.agency_id", "organization", "agency_id", "organization", "id"),
        ("organization_members.organization_id", "organization_members", "organization_id", "organization", "id"),
        ("segment.organization_id", "segment", "organization_id", "organization", "id"),
        ("account_integration.organization_id", "account_integration", "organization_id", "organization", "id"),
        ("org_resource.organization_id", "org_resource", "organization_id", "organization", "id"),
        ("segment_version.segment_id", "segment_version", "segment_id", "segment", "id"),
        ("account_integration_profiles.account_integration_id", "account_integration_profiles", "account_integration_id", "account_integration", "id"),
        ("ad_entity.profile_id", "ad_entity", "profile_id", "account_integration_profiles", "profile_id"),
        ("campaign_fact.campaign_id", "campaign_fact", "campaign_id", "ad_entity", "id"),
    ]
    frames = [_orphans(name, t[child], column, t[parent], key) for name, child, column, parent, key in checks]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
