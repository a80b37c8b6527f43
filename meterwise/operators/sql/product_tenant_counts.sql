WITH $_periods_month, $_usage_sets
SELECT period AS month, product_id, CAST(count(DISTINCT organization_id) AS BIGINT) AS tenants
FROM billable
WHERE product_id IS NOT NULL
GROUP BY period, product_id
