WITH $_periods_month, $_usage_sets
SELECT DISTINCT period AS month, organization_id, product_id
FROM billable
WHERE product_id IS NOT NULL
