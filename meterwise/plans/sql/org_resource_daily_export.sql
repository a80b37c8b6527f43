WITH ic AS ($__integration_counts),
aa AS ($__ad_account_counts),
dsp AS ($__dsp_counts),
sv AS ($__seller_vendor_counts),
kw AS ($__keyword_counts),
nf AS ($__non_free_keyword_counts),
rb AS ($__rulebook_counts),
db AS ($__dashboard_counts),
mem AS ($__member_counts),
au AS ($__automation_counts),
usage_ AS ($__asin_count_as_of),
base AS (
    SELECT CAST(d AS DATE) AS day, o.*, e.id AS be_id, e.name AS be_name, e.locked AS be_locked,
           e.enabled AS be_enabled, e.salesforce_id AS be_salesforce_id
    FROM generate_series(CAST(DATE '$start' AS TIMESTAMP), CAST(DATE '$end' AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
    JOIN organization o ON o.created_date <= CAST(d AS DATE)
    JOIN organization e ON e.id = coalesce(o.agency_id, o.id)
)
SELECT CAST(b.day AS TIMESTAMP) AS day, b.id AS organization_id, b.name AS organization_name,
       b.locked AS organization_locked, b.enabled AS organization_enabled,
       b.be_id AS billing_entity_id, b.be_name AS billing_entity_name, b.be_locked AS billing_entity_locked,
       b.be_enabled AS billing_entity_enabled, b.be_salesforce_id AS billing_entity_salesforce_id,
       ic.advertising_integrations, aa.advertising_accounts, aa.advertising_marketplaces, aa.advertising_campaigns,
       dsp.dsp_advertising_accounts, dsp.dsp_advertisers,
       sv.seller_central_accounts, sv.vendor_central_accounts, sv.spapi_marketplaces,
       b.sov_keyword_cap, b.asin_cap, b.ad_account_cap,
       kw.sov_keywords_enabled, kw.sov_keywords_disabled,
       nf.non_free_sov_keywords_enabled, nf.non_free_sov_keywords_disabled,
       rb.rulebooks, b.dashboard_cap, db.dashboards, b.user_cap, mem.org_members,
       au.enabled_automations, au.enabled_time_parting_automations, au.enabled_roi_optimization_automations,
       au.enabled_advanced_budget_control_automations, au.enabled_asin_harvesting_automations,
       au.enabled_budget_pacing_automations, au.enabled_keyword_harvesting_automations,
       au.enabled_sov_targeting_automations,
       usage_.asin_count AS asin_usage
FROM base b
LEFT JOIN ic ON ic.day = b.day AND ic.organization_id = b.id
LEFT JOIN aa ON aa.day = b.day AND aa.organization_id = b.id
LEFT JOIN dsp ON dsp.organization_id = b.id
LEFT JOIN sv ON sv.day = b.day AND sv.organization_id = b.id
LEFT JOIN kw ON kw.day = b.day AND kw.organization_id = b.id
LEFT JOIN nf ON nf.day = b.day AND nf.organization_id = b.id
LEFT JOIN rb ON rb.day = b.day AND rb.organization_id = b.id
LEFT JOIN db ON db.day = b.day AND db.organization_id = b.id
LEFT JOIN mem ON mem.organization_id = b.id
LEFT JOIN au ON au.day = b.day AND au.organization_id = b.id
LEFT JOIN usage_ ON usage_.day = b.day AND usage_.organization_id = b.id
