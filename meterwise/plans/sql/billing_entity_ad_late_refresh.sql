WITH $_reach,
affected AS (
    SELECT DISTINCT report_date AS day FROM campaign_fact
    WHERE report_date BETWEEN DATE '$start' AND DATE '$end' AND loaded_at > TIMESTAMP '$cutoff'
)
SELECT billing_entity_id, billing_entity_name, billing_entity_locked, report_date_day,
       attributed_sales_14_day__sum, cost__sum
FROM rollup
WHERE (attributed_sales_14_day__sum > 0 OR cost__sum > 0)
  AND report_date_day IN (SELECT day FROM affected)
