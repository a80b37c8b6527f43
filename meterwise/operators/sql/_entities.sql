resolved AS (
    SELECT o.id AS organization_id, e.id AS billing_entity_id, e.name AS billing_entity_name,
           e.locked AS billing_entity_locked, e.enabled AS billing_entity_enabled,
           e.salesforce_id AS billing_entity_salesforce_id
    FROM organization o JOIN organization e ON e.id = coalesce(o.agency_id, o.id)
),
org_profiles AS (
    SELECT DISTINCT i.organization_id, l.profile_id
    FROM account_integration_profiles l JOIN account_integration i ON l.account_integration_id = i.id
    WHERE l.status = 'active' AND l.selected_status = 'active' AND i.active_int = 1
),
reach AS (
    SELECT DISTINCT r.billing_entity_id, r.billing_entity_name, r.billing_entity_locked, c.id AS campaign_id
    FROM org_profiles op
    JOIN resolved r ON r.organization_id = op.organization_id
    JOIN ad_entity c ON c.profile_id = op.profile_id AND c.entity_type = 'campaign'
)
