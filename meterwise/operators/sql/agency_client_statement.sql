WITH $_reach,
billed AS (
    SELECT billing_entity_id, report_date_day FROM rollup WHERE attributed_sales_14_day__sum > 0 OR cost__sum > 0
),
clients AS (
    SELECT DISTINCT r.billing_entity_id, r.organization_id, c.id AS campaign_id
    FROM resolved r JOIN org_profiles p ON p.organization_id = r.organization_id
    JOIN ad_entity c ON c.profile_id = p.profile_id AND c.entity_type = 'campaign'
),
judged AS (
    SELECT *, count(*) OVER (PARTITION BY billing_entity_id, campaign_id) > 1 AS shared FROM clients
)
SELECT j.billing_entity_id, j.organization_id, CAST(date_trunc('month', f.report_date) AS DATE) AS month,
       CAST(sum(f.sales) FILTER (NOT j.shared) AS DECIMAL(38, 8)) AS own_sales,
       CAST(sum(f.cost) FILTER (NOT j.shared) AS DECIMAL(38, 8)) AS own_cost,
       CAST(sum(f.sales) FILTER (j.shared) AS DECIMAL(38, 8)) AS shared_sales,
       CAST(sum(f.cost) FILTER (j.shared) AS DECIMAL(38, 8)) AS shared_cost
FROM judged j
JOIN facts_usd f ON f.campaign_id = j.campaign_id
JOIN billed b ON b.billing_entity_id = j.billing_entity_id AND b.report_date_day = f.report_date
GROUP BY ALL
