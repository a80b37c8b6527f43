WITH $_entities
SELECT organization_id, billing_entity_id, billing_entity_name, billing_entity_locked, billing_entity_enabled,
       billing_entity_salesforce_id
FROM resolved
