SELECT 'organization' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) AS BIGINT) AS rows_written FROM organization
UNION ALL SELECT 'organization_members', count(*), count(*) FROM organization_members
UNION ALL SELECT 'permission_grant', count(*), count(*) FROM permission_grant
UNION ALL SELECT 'segment', count(*), count(*) FROM segment
UNION ALL SELECT 'segment_version', count(*), count(*) FROM segment_version
UNION ALL SELECT 'account_integration', count(*), count(*) FROM account_integration
UNION ALL SELECT 'account_integration_profiles', count(*), count(*) FROM account_integration_profiles
UNION ALL SELECT 'ad_entity', count(*), count(*) FROM ad_entity
UNION ALL SELECT 'campaign_fact', count(*), count(*) FROM campaign_fact
UNION ALL SELECT 'currency_conversion', count(*), count(*) FROM currency_conversion
UNION ALL SELECT 'calendar', count(*), count(*) FROM calendar
UNION ALL SELECT 'org_resource', count(*), count(*) FROM org_resource
