SELECT i.organization_id,
       CAST(count(DISTINCT l.profile_id) AS BIGINT) AS dsp_advertising_accounts,
       CAST(count(DISTINCT a.id) AS BIGINT) AS dsp_advertisers
FROM account_integration i
JOIN account_integration_profiles l ON l.account_integration_id = i.id
JOIN ad_entity a ON a.profile_id = l.profile_id AND a.entity_type = 'dsp_advertiser'
WHERE i.active_int = 1 AND l.status = 'active' AND l.selected_status = 'active'
GROUP BY i.organization_id
