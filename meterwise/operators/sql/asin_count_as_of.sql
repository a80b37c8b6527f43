WITH $_periods_instant, $_usage_sets
SELECT period AS day, organization_id, CAST(count(DISTINCT product_id) AS BIGINT) AS asin_count
FROM billable
GROUP BY period, organization_id
