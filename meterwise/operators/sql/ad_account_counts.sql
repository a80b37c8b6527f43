SELECT CAST(l.updated_at AS DATE) AS day, i.organization_id,
       CAST(count(DISTINCT l.profile_id) AS BIGINT) AS advertising_accounts,
       CAST(count(DISTINCT c.country_code) AS BIGINT) AS advertising_marketplaces,
       CAST(count(*) AS BIGINT) AS advertising_campaigns
FROM account_integration i
JOIN account_integration_profiles l ON l.account_integration_id = i.id
JOIN ad_entity c ON c.profile_id = l.profile_id AND c.entity_type = 'campaign'
WHERE i.active_int = 1 AND l.status = 'active' AND l.selected_status = 'active'
  AND l.updated_at = CAST(CAST(l.updated_at AS DATE) AS TIMESTAMP)
  AND CAST(l.updated_at AS DATE) BETWEEN DATE '$start' AND DATE '$end'
GROUP BY 1, 2
