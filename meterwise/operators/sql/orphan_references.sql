SELECT 'organization.agency_id' AS relation, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM organization p WHERE p.id = c.agency_id)) AS BIGINT) AS orphan_rows
FROM organization c WHERE c.agency_id IS NOT NULL
UNION ALL
SELECT 'organization_members.organization_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM organization p WHERE p.id = c.organization_id))
FROM organization_members c WHERE c.organization_id IS NOT NULL
UNION ALL
SELECT 'segment.organization_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM organization p WHERE p.id = c.organization_id))
FROM segment c WHERE c.organization_id IS NOT NULL
UNION ALL
SELECT 'account_integration.organization_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM organization p WHERE p.id = c.organization_id))
FROM account_integration c WHERE c.organization_id IS NOT NULL
UNION ALL
SELECT 'org_resource.organization_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM organization p WHERE p.id = c.organization_id))
FROM org_resource c WHERE c.organization_id IS NOT NULL
UNION ALL
SELECT 'segment_version.segment_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM segment p WHERE p.id = c.segment_id))
FROM segment_version c WHERE c.segment_id IS NOT NULL
UNION ALL
SELECT 'account_integration_profiles.account_integration_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM account_integration p WHERE p.id = c.account_integration_id))
FROM account_integration_profiles c WHERE c.account_integration_id IS NOT NULL
UNION ALL
SELECT 'ad_entity.profile_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM account_integration_profiles p WHERE p.profile_id = c.profile_id))
FROM ad_entity c WHERE c.profile_id IS NOT NULL
UNION ALL
SELECT 'campaign_fact.campaign_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ad_entity p WHERE p.id = c.campaign_id))
FROM campaign_fact c WHERE c.campaign_id IS NOT NULL
