SELECT id AS org_id, name, salesforce_id, agency_id, asin_cap,
       CASE WHEN id IN (SELECT grantee_id FROM permission_grant WHERE codename = '$codename') THEN TRUE ELSE FALSE END
           AS has_access_to_segment
FROM organization
WHERE enabled = TRUE AND locked = 0
