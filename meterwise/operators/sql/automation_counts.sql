SELECT CAST(updated_at AS DATE) AS day, organization_id,
       CAST(sum(CASE WHEN enabled_int = 1 THEN 1 ELSE 0 END) AS BIGINT) AS enabled_automations,
       CAST(sum(CASE WHEN enabled_int = 1 AND capability_id = 'time_parting' THEN 1 ELSE 0 END) AS BIGINT) AS enabled_time_parting_automations,
       CAST(sum(CASE WHEN enabled_int = 1 AND capability_id = 'roi_optimization' THEN 1 ELSE 0 END) AS BIGINT) AS enabled_roi_optimization_automations,
       CAST(sum(CASE WHEN enabled_int = 1 AND capability_id = 'advanced_budget_control' THEN 1 ELSE 0 END) AS BIGINT) AS enabled_advanced_budget_control_automations,
       CAST(sum(CASE WHEN enabled_int = 1 AND capability_id = 'asin_harvesting' THEN 1 ELSE 0 END) AS BIGINT) AS enabled_asin_harvesting_automations,
       CAST(sum(CASE WHEN enabled_int = 1 AND capability_id = 'budget_pacing' THEN 1 ELSE 0 END) AS BIGINT) AS enabled_budget_pacing_automations,
       CAST(sum(CASE WHEN enabled_int = 1 AND capability_id = 'keyword_harvesting' THEN 1 ELSE 0 END) AS BIGINT) AS enabled_keyword_harvesting_automations,
       CAST(sum(CASE WHEN enabled_int = 1 AND capability_id = 'sov_targeting' THEN 1 ELSE 0 END) AS BIGINT) AS enabled_sov_targeting_automations
FROM org_resource
WHERE resource_type = 'automation_task'
  AND updated_at = CAST(CAST(updated_at AS DATE) AS TIMESTAMP)
  AND CAST(updated_at AS DATE) BETWEEN DATE '$start' AND DATE '$end'
GROUP BY 1, 2
