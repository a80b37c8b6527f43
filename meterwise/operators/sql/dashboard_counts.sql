SELECT CAST(updated_at AS DATE) AS day, organization_id, CAST(count(*) AS BIGINT) AS dashboards
FROM org_resource
WHERE resource_type = 'dashboard'
  AND updated_at = CAST(CAST(updated_at AS DATE) AS TIMESTAMP)
  AND CAST(updated_at AS DATE) BETWEEN DATE '$start' AND DATE '$end'
GROUP BY 1, 2
