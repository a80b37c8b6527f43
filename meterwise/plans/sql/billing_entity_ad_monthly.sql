WITH daily AS ($__billing_entity_ad_daily_export)
SELECT billing_entity_id, any_value(billing_entity_name) AS billing_entity_name,
       any_value(billing_entity_locked) AS billing_entity_locked,
       CAST(date_trunc('month', report_date_day) AS DATE) AS month,
       CAST(sum(attributed_sales_14_day__sum) AS DECIMAL(38, 8)) AS attributed_sales_14_day__sum,
       CAST(sum(cost__sum) AS DECIMAL(38, 8)) AS cost__sum,
       CAST(count(*) AS BIGINT) AS active_days
FROM daily
GROUP BY billing_entity_id, CAST(date_trunc('month', report_date_day) AS DATE)
