"""Read a warehouse in its own layout of 22 tables, and bring it into the twelve that reports read.

The warehouse keeps what has a name or a place of its own in a table of its own: permissions, profiles,
seller accounts and keywords. The reports read grants, ad entities and feature objects as one table
each, with those facts beside every row that refers to them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.schemas import AD_ENTITY, ORG_RESOURCE, PERMISSION_GRANT, TABLES
from meterwise.sources.snapshot import stage_snapshot
from meterwise.sources.warehouse import SchemaMismatch, conform


@dataclass(frozen=True)
class Part:
    """A source table whose rows become rows of one kind of a report table.

    ``renamed`` gives the source's names of columns that the report table names otherwise. ``catalog``
    is the source table that holds ``facts`` for the ids in the column ``refers``.
    """

    table: str
    kind: str
    columns: tuple[str, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)
    refers: str | None = None
    catalog: str | None = None
    facts: tuple[str, ...] = ()


_FEATURE = {"resource_id": "id"}
_PERMISSION = dict(refers="permission_id", catalog="auth_permission", facts=("codename",))
_PROFILE = dict(refers="profile_id", catalog="profile", facts=("country_code",))

#: Report tables that several source tables make up, the column that names the kind, and their parts.
MERGED: dict[str, tuple[T.StructType, str, tuple[Part, ...]]] = {
    "permission_grant": (PERMISSION_GRANT, "grantee_kind", (
        Part("organization_permissions", "organization", ("grantee_id", "permission_id", "granted_at"), {"grantee_id": "organization_id"}, **_PERMISSION),
        Part("organizationgroup_permissions", "group", ("grantee_id", "permission_id", "granted_at"), {"grantee_id": "organizationgroup_id"}, **_PERMISSION),
    )),
    "ad_entity": (AD_ENTITY, "entity_type", (
        Part("campaign", "campaign", ("id", "profile_id", "ad_product", "name", "state", "created_at"), **_PROFILE),
        Part("dsp_advertiser", "dsp_advertiser", ("id", "profile_id", "name", "state", "created_at"), **_PROFILE),
    )),
    "org_resource": (ORG_RESOURCE, "resource_type", (
        Part("automation_task", "automation_task", ("resource_id", "organization_id", "capability_id", "enabled_int", "created_at", "updated_at"), _FEATURE),
        Part("rulebook", "rulebook", ("resource_id", "organization_id", "name", "created_at", "updated_at"), _FEATURE),
        Part("dashboard", "dashboard", ("resource_id", "organization_id", "name", "created_at", "updated_at"), _FEATURE),
        Part("seller_central_account_integration", "seller_central_integration",
             ("resource_id", "organization_id", "seller_central_account_id", "created_at", "updated_at"), _FEATURE,
             "seller_central_account_id", "seller_central_account", ("integration_type", "country", "region")),
        Part("sov_keyword_subscription", "sov_keyword_subscription",
             ("resource_id", "organization_id", "keyword_id", "subscription_state", "created_at", "updated_date"), _FEATURE,
             "keyword_id", "sov_keyword", ("keyword_text", "downstream_managed")),
    )),
}
#: The other report tables are source tables as they are, one of them under another name.
SINGLE = {name: {"campaign_fact": "campaign_fact_redshift"}.get(name, name) for name in TABLES if name not in MERGED}


def source_schemas() -> dict[str, T.StructType]:
    """The columns that each of the 22 source tables must have, with their types."""
    schemas = {source: TABLES[name] for name, source in SINGLE.items()}
    for schema, _, parts in MERGED.values():
        for part in parts:
            schemas[part.table] = T.StructType([T.StructField(part.renamed.get(name, name), schema[name].dataType) for name in part.columns])
            if part.catalog:
                columns = [("id", T.LongType()), *[(name, schema[name].dataType) for name in part.facts]]
                schemas[part.catalog] = T.StructType([T.StructField(*column) for column in columns])
    return schemas


def report_tables(source: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The twelve report tables from the 22 source tables, given by name.

    Every source row gives one row, repeats included. Where it refers to an id that the catalog lacks,
    the facts are NULL; of several catalog rows with one id any one counts, always the same. A missing
    table or column raises :class:`~meterwise.sources.warehouse.SchemaMismatch`.
    """
    schemas = source_schemas()
    missing = sorted(set(schemas) - set(source))
    if missing:
        raise SchemaMismatch(f"the source lacks {', '.join(missing)}")
    read = {name: conform(source[name], schema, name) for name, schema in schemas.items()}
    tables = {name: read[table] for name, table in SINGLE.items()}
    for name, (schema, kind, parts) in MERGED.items():
        tables[name] = reduce(DataFrame.unionByName, [_rows(read, part, schema, kind) for part in parts])
    return {name: tables[name] for name in TABLES}


def _rows(read: Mapping[str, DataFrame], part: Part, schema: T.StructType, kind: str) -> DataFrame:
    rows = read[part.table].select(*[F.col(part.renamed.get(name, name)).alias(name) for name in part.columns])
    if part.catalog:
        facts = F.min(F.struct(*part.facts)).alias("facts")
        catalog = read[part.catalog].groupBy(F.col("id").alias("known")).agg(facts)
        rows = rows.join(catalog, F.col(part.refers) == F.col("known"), "left")
    columns = {kind: F.lit(part.kind)} | {name: F.col(name) for name in part.columns} | {name: F.col(f"facts.{name}") for name in part.facts}
    return rows.select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def stage_source_layout(spark: SparkSession, source: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write the twelve report tables below ``target``, which must not hold any of them yet.

    One row per table: ``table_name``, ``source_tables`` (how many it came from) and ``rows_written``.
    """
    made_of = {name: 1 for name in SINGLE}
    for name, (_, _, parts) in MERGED.items():
        made_of[name] = len({part.table for part in parts} | {part.catalog for part in parts if part.catalog})
    staged = stage_snapshot(spark, report_tables(source), target)
    counts = F.create_map(*[F.lit(x) for pair in made_of.items() for x in pair])
    return staged.select("table_name", counts[F.col("table_name")].cast("int").alias("source_tables"), "rows_written")
