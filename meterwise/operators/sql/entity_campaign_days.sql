WITH $_reach
SELECT billing_entity_id, billing_entity_name, billing_entity_locked, day, campaign_id FROM campaign_days
