WITH rows_ AS (
    SELECT 'account_integration' AS source, updated_at FROM account_integration
    UNION ALL SELECT 'account_integration_profiles', updated_at FROM account_integration_profiles
    UNION ALL SELECT resource_type, updated_at FROM org_resource
              WHERE resource_type IN ('automation_task', 'rulebook', 'dashboard', 'seller_central_integration')
)
SELECT source, CAST(updated_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS updated_rows,
       CAST(sum(CASE WHEN updated_at = CAST(CAST(updated_at AS DATE) AS TIMESTAMP) THEN 1 ELSE 0 END) AS BIGINT) AS stamped_rows
FROM rows_
WHERE CAST(updated_at AS DATE) BETWEEN DATE '$start' AND DATE '$end'
GROUP BY 1, 2
