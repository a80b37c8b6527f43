$__billing_entity_ad_daily_export
