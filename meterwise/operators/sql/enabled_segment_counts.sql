SELECT organization_id, CAST(count(*) AS BIGINT) AS segment_count
FROM segment
WHERE enabled = 1
GROUP BY organization_id
