SELECT DISTINCT i.organization_id, l.profile_id
FROM account_integration_profiles l JOIN account_integration i ON l.account_integration_id = i.id
WHERE l.status = 'active' AND l.selected_status = 'active' AND i.active_int = 1
