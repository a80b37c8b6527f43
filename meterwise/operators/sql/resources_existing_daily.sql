WITH days AS (
    SELECT CAST(d AS DATE) AS day, d + INTERVAL 1 DAY AS next
    FROM generate_series(CAST(DATE '$start' AS TIMESTAMP), CAST(DATE '$end' AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
),
owned AS (
    SELECT d.day, r.* FROM org_resource r JOIN days d ON r.created_at < d.next
),
links AS (
    SELECT i.organization_id, i.created_at, l.profile_id
    FROM account_integration i JOIN account_integration_profiles l ON l.account_integration_id = i.id
    WHERE i.active_int = 1 AND l.status = 'active' AND l.selected_status = 'active'
),
ads AS (
    SELECT d.day, l.organization_id, a.*
    FROM links l JOIN ad_entity a ON a.profile_id = l.profile_id
    JOIN days d ON l.created_at < d.next AND a.created_at < d.next
),
integrations AS (
    SELECT d.day, i.organization_id, count(*) AS advertising_integrations
    FROM account_integration i JOIN days d ON i.created_at < d.next GROUP BY ALL
),
members AS (
    SELECT d.day, m.organization_id, count(*) AS org_members
    FROM organization_members m JOIN days d ON m.joined_at < d.next GROUP BY ALL
),
campaigns AS (
    SELECT day, organization_id, count(DISTINCT profile_id) AS advertising_accounts,
           count(DISTINCT country_code) AS advertising_marketplaces, count(*) AS advertising_campaigns
    FROM ads WHERE entity_type = 'campaign' GROUP BY ALL
),
advertisers AS (
    SELECT day, organization_id, count(DISTINCT profile_id) AS dsp_advertising_accounts, count(DISTINCT id) AS dsp_advertisers
    FROM ads WHERE entity_type = 'dsp_advertiser' GROUP BY ALL
),
tasks AS (
    SELECT day, organization_id, count(*) FILTER (enabled_int = 1) AS enabled_automations,
           count(*) FILTER (enabled_int = 1 AND capability_id = 'time_parting') AS enabled_time_parting_automations,
           count(*) FILTER (enabled_int = 1 AND capability_id = 'roi_optimization') AS enabled_roi_optimization_automations,
           count(*) FILTER (enabled_int = 1 AND capability_id = 'advanced_budget_control') AS enabled_advanced_budget_control_automations,
           count(*) FILTER (enabled_int = 1 AND capability_id = 'asin_harvesting') AS enabled_asin_harvesting_automations,
           count(*) FILTER (enabled_int = 1 AND capability_id = 'budget_pacing') AS enabled_budget_pacing_automations,
           count(*) FILTER (enabled_int = 1 AND capability_id = 'keyword_harvesting') AS enabled_keyword_harvesting_automations,
           count(*) FILTER (enabled_int = 1 AND capability_id = 'sov_targeting') AS enabled_sov_targeting_automations
    FROM owned WHERE resource_type = 'automation_task' GROUP BY ALL
),
sellers AS (
    SELECT day, organization_id, count(*) FILTER (integration_type = 'seller_central') AS seller_central_accounts,
           count(*) FILTER (integration_type = 'vendor_central') AS vendor_central_accounts,
           count(DISTINCT coalesce(country, region)) AS spapi_marketplaces
    FROM owned WHERE resource_type = 'seller_central_integration' AND seller_central_account_id IS NOT NULL GROUP BY ALL
),
keywords AS (
    SELECT day, organization_id, count(*) FILTER (subscription_state = 'enabled') AS sov_keywords_enabled,
           count(*) FILTER (subscription_state <> 'enabled') AS sov_keywords_disabled
    FROM owned WHERE resource_type = 'sov_keyword_subscription' GROUP BY ALL
),
billable_keywords AS (
    SELECT day, organization_id, count(*) FILTER (subscription_state = 'enabled') AS non_free_sov_keywords_enabled,
           count(*) FILTER (subscription_state <> 'enabled') AS non_free_sov_keywords_disabled
    FROM owned WHERE resource_type = 'sov_keyword_subscription' AND downstream_managed = false GROUP BY ALL
),
books AS (SELECT day, organization_id, count(*) AS rulebooks FROM owned WHERE resource_type = 'rulebook' GROUP BY ALL),
boards AS (SELECT day, organization_id, count(*) AS dashboards FROM owned WHERE resource_type = 'dashboard' GROUP BY ALL),
existing AS (
    SELECT * FROM integrations FULL JOIN members USING (day, organization_id) FULL JOIN campaigns USING (day, organization_id)
    FULL JOIN advertisers USING (day, organization_id) FULL JOIN tasks USING (day, organization_id)
    FULL JOIN sellers USING (day, organization_id) FULL JOIN keywords USING (day, organization_id)
    FULL JOIN billable_keywords USING (day, organization_id) FULL JOIN books USING (day, organization_id)
    FULL JOIN boards USING (day, organization_id)
),
reported AS (
    SELECT * FROM ($__integration_counts) FULL JOIN ($__ad_account_counts) USING (day, organization_id)
    FULL JOIN ($__automation_counts) USING (day, organization_id) FULL JOIN ($__seller_vendor_counts) USING (day, organization_id)
    FULL JOIN ($__keyword_counts) USING (day, organization_id) FULL JOIN ($__non_free_keyword_counts) USING (day, organization_id)
    FULL JOIN ($__rulebook_counts) USING (day, organization_id) FULL JOIN ($__dashboard_counts) USING (day, organization_id)
    FULL JOIN (SELECT day, m.* FROM days, ($__member_counts) m) USING (day, organization_id)
    FULL JOIN (SELECT day, s.* FROM days, ($__dsp_counts) s) USING (day, organization_id)
),
e AS (UNPIVOT existing ON COLUMNS(* EXCLUDE (day, organization_id)) INTO NAME measure VALUE existing_count),
r AS (UNPIVOT reported ON COLUMNS(* EXCLUDE (day, organization_id)) INTO NAME measure VALUE snapshot_count)
SELECT day, organization_id, measure, existing_count, snapshot_count
FROM e FULL JOIN r USING (day, organization_id, measure)
