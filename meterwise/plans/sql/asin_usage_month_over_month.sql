WITH monthly AS ($__asin_count_by_month)
SELECT m.month, m.organization_id, m.asin_count, p.asin_count AS previous_asin_count,
       CAST(m.asin_count - p.asin_count AS BIGINT) AS change
FROM monthly m
LEFT JOIN monthly p ON p.organization_id = m.organization_id AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
WHERE m.month >= CAST(date_trunc('month', DATE '$report_start') AS DATE)
