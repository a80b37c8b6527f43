SELECT organization_id, CAST(count(*) AS BIGINT) AS org_members
FROM organization_members
GROUP BY organization_id
