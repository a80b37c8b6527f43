WITH keyed AS (
    SELECT campaign_id, ad_group_id, report_date, CAST(count(*) AS BIGINT) AS fact_rows,
           min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM campaign_fact
    GROUP BY campaign_id, ad_group_id, report_date
    HAVING count(*) > 1
),
uniq AS (
    SELECT campaign_id, ad_group_id, report_date, CAST(count(*) AS BIGINT) AS distinct_rows
    FROM (SELECT DISTINCT * FROM campaign_fact) d
    GROUP BY campaign_id, ad_group_id, report_date
)
SELECT k.campaign_id, k.ad_group_id, k.report_date, k.fact_rows, u.distinct_rows, k.first_loaded_at, k.last_loaded_at
FROM keyed k JOIN uniq u
  ON u.campaign_id = k.campaign_id AND u.ad_group_id IS NOT DISTINCT FROM k.ad_group_id AND u.report_date = k.report_date
