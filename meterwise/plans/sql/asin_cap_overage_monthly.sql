WITH monthly AS ($__asin_count_by_month)
SELECT m.month, m.organization_id, o.asin_cap, m.asin_count, CAST(m.asin_count - o.asin_cap AS BIGINT) AS overage
FROM monthly m JOIN organization o ON o.id = m.organization_id
WHERE o.asin_cap IS NOT NULL AND o.asin_cap < m.asin_count
