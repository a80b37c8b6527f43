WITH snap AS ($__org_resource_daily_export),
caps AS (
    SELECT CAST(day AS DATE) AS day, organization_id, billing_entity_id, 'asin' AS cap,
           CAST(asin_cap AS BIGINT) AS cap_value, CAST(asin_usage AS BIGINT) AS measure FROM snap
    UNION ALL
    SELECT CAST(day AS DATE), organization_id, billing_entity_id, 'ad_account', ad_account_cap, advertising_accounts FROM snap
    UNION ALL
    SELECT CAST(day AS DATE), organization_id, billing_entity_id, 'dashboard', dashboard_cap, dashboards FROM snap
    UNION ALL
    SELECT CAST(day AS DATE), organization_id, billing_entity_id, 'user', user_cap, org_members FROM snap
    UNION ALL
    SELECT CAST(day AS DATE), organization_id, billing_entity_id, 'sov_keyword', sov_keyword_cap, sov_keywords_enabled FROM snap
)
SELECT day, organization_id, billing_entity_id, cap, cap_value, measure, CAST(measure - cap_value AS BIGINT) AS excess
FROM caps
WHERE cap_value IS NOT NULL AND measure IS NOT NULL AND measure > cap_value
