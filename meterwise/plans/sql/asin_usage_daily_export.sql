WITH monthly AS ($__asin_count_by_month),
seg AS (SELECT organization_id, count(*) AS segment_count FROM segment WHERE enabled = 1 GROUP BY organization_id),
days AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series(CAST(DATE '$start' AS TIMESTAMP), CAST(DATE '$end' AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
)
SELECT o.id AS org_id, o.name, o.salesforce_id, o.agency_id, o.asin_cap,
       CASE WHEN o.id IN (SELECT grantee_id FROM permission_grant WHERE codename = '$codename') THEN TRUE ELSE FALSE END
           AS has_access_to_segment,
       CAST(s.segment_count AS BIGINT) AS segment_count,
       m.asin_count,
       CAST(days.day AS TIMESTAMP) AS date
FROM organization o
CROSS JOIN days
LEFT JOIN seg s ON s.organization_id = o.id
LEFT JOIN monthly m ON m.organization_id = o.id AND m.month = CAST(date_trunc('month', days.day) AS DATE)
WHERE o.enabled = TRUE AND o.locked = 0
