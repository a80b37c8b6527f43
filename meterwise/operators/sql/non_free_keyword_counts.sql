SELECT updated_date AS day, organization_id,
       CAST(sum(CASE WHEN subscription_state = 'enabled' THEN 1 ELSE 0 END) AS BIGINT) AS non_free_sov_keywords_enabled,
       CAST(sum(CASE WHEN subscription_state <> 'enabled' THEN 1 ELSE 0 END) AS BIGINT) AS non_free_sov_keywords_disabled
FROM org_resource
WHERE resource_type = 'sov_keyword_subscription' AND updated_date BETWEEN DATE '$start' AND DATE '$end'
  AND downstream_managed IS FALSE
GROUP BY 1, 2
