SELECT CAST(updated_at AS DATE) AS day, organization_id,
       CAST(sum(CASE WHEN integration_type = 'seller_central' THEN 1 ELSE 0 END) AS BIGINT) AS seller_central_accounts,
       CAST(sum(CASE WHEN integration_type = 'vendor_central' THEN 1 ELSE 0 END) AS BIGINT) AS vendor_central_accounts,
       CAST(count(DISTINCT coalesce(country, region)) AS BIGINT) AS spapi_marketplaces
FROM org_resource
WHERE resource_type = 'seller_central_integration' AND seller_central_account_id IS NOT NULL
  AND updated_at = CAST(CAST(updated_at AS DATE) AS TIMESTAMP)
  AND CAST(updated_at AS DATE) BETWEEN DATE '$start' AND DATE '$end'
GROUP BY 1, 2
