"""Declared schemas of the raw warehouse tables.

Every source is read with these types, never inferred: integer flags stay ``int``, booleans stay
``boolean``, timestamps carry no zone, money is ``decimal(18,2)`` in the row's own currency and
rates are ``decimal(12,6)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()
_BOOL = T.BooleanType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(12, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORGANIZATION = _struct(
    ("id", _LONG), ("name", _STR), ("salesforce_id", _STR), ("agency_id", _LONG),
    ("enabled", _BOOL), ("locked", _INT), ("asin_cap", _INT), ("sov_keyword_cap", _INT),
    ("ad_account_cap", _INT), ("dashboard_cap", _INT), ("user_cap", _INT), ("created_date", _DATE),
)
ORGANIZATION_MEMBERS = _struct(
    ("id", _LONG), ("organization_id", _LONG), ("user_id", _LONG), ("role", _STR), ("joined_at", _TS),
)
PERMISSION_GRANT = _struct(
    ("grantee_kind", _STR), ("grantee_id", _LONG), ("permission_id", _LONG), ("codename", _STR),
    ("granted_at", _TS),
)
SEGMENT = _struct(
    ("id", _LONG), ("organization_id", _LONG), ("name", _STR), ("enabled", _INT), ("is_demo", _INT),
    ("cobalt_segment_id", _LONG), ("created_at", _TS),
)
SEGMENT_VERSION = _struct(
    ("version_id", _LONG), ("segment_id", _LONG), ("product_id", _STR), ("created_at", _TS),
    ("inactive_at", _TS), ("paused_at", _TS),
)
ACCOUNT_INTEGRATION = _struct(
    ("id", _LONG), ("organization_id", _LONG), ("integration_type", _STR), ("active_int", _INT),
    ("created_at", _TS), ("updated_at", _TS),
)
ACCOUNT_INTEGRATION_PROFILES = _struct(
    ("id", _LONG), ("account_integration_id", _LONG), ("profile_id", _LONG), ("status", _STR),
    ("selected_status", _STR), ("updated_at", _TS),
)
AD_ENTITY = _struct(
    ("id", _LONG), ("entity_type", _STR), ("profile_id", _LONG), ("country_code", _STR),
    ("ad_product", _STR), ("name", _STR), ("state", _STR), ("created_at", _TS),
)
CAMPAIGN_FACT = _struct(
    ("campaign_id", _LONG), ("ad_group_id", _LONG), ("report_date", _DATE), ("currency_code_id", _STR),
    ("impressions", _LONG), ("click_count", _LONG), ("combined_attributed_sales_14_day", MONEY),
    ("cost", MONEY), ("loaded_at", _TS),
)
CURRENCY_CONVERSION = _struct(
    ("date", _DATE), ("from_currency_id", _STR), ("to_currency_id", _STR), ("rate", RATE), ("source", _STR),
)
CALENDAR = _struct(
    ("date", _DATE), ("year", _INT), ("month", _INT), ("day_of_week", _INT), ("month_start", _DATE),
)
ORG_RESOURCE = _struct(
    ("resource_type", _STR), ("resource_id", _LONG), ("organization_id", _LONG), ("name", _STR),
    ("capability_id", _STR), ("enabled_int", _INT), ("seller_central_account_id", _LONG),
    ("integration_type", _STR), ("country", _STR), ("region", _STR), ("keyword_id", _LONG),
    ("keyword_text", _STR), ("subscription_state", _STR), ("downstream_managed", _BOOL),
    ("created_at", _TS), ("updated_at", _TS), ("updated_date", _DATE),
)
ORGANIZATION_HISTORY = _struct(
    ("organization_id", _LONG), ("valid_from", _DATE), ("agency_id", _LONG), ("enabled", _BOOL),
    ("locked", _INT), ("asin_cap", _INT), ("sov_keyword_cap", _INT), ("ad_account_cap", _INT),
    ("dashboard_cap", _INT), ("user_cap", _INT),
)
ORGANIZATION_GROUP_MEMBERS = _struct(
    ("id", _LONG), ("group_id", _LONG), ("organization_id", _LONG), ("added_at", _TS),
)

#: Every raw table the reports read, by its warehouse name.
TABLES: dict[str, T.StructType] = {
    "organization": ORGANIZATION,
    "organization_members": ORGANIZATION_MEMBERS,
    "permission_grant": PERMISSION_GRANT,
    "segment": SEGMENT,
    "segment_version": SEGMENT_VERSION,
    "account_integration": ACCOUNT_INTEGRATION,
    "account_integration_profiles": ACCOUNT_INTEGRATION_PROFILES,
    "ad_entity": AD_ENTITY,
    "campaign_fact": CAMPAIGN_FACT,
    "currency_conversion": CURRENCY_CONVERSION,
    "calendar": CALENDAR,
    "org_resource": ORG_RESOURCE,
}

#: Tables that only jobs about organizations read; a snapshot for the reports goes without them.
ADDITIONS: dict[str, T.StructType] = {
    "organization_history": ORGANIZATION_HISTORY,
    "organization_group_members": ORGANIZATION_GROUP_MEMBERS,
}
