SELECT id, name, salesforce_id, agency_id, asin_cap
FROM organization
WHERE enabled = TRUE AND locked = 0
