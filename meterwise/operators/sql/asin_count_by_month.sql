WITH $_periods_month, $_usage_sets
SELECT period AS month, organization_id, CAST(count(DISTINCT product_id) AS BIGINT) AS asin_count
FROM billable
GROUP BY period, organization_id
