WITH $_reach
SELECT report_date, campaign_id,
       CAST(sales AS DECIMAL(38, 8)) AS attributed_sales_14_day__sum,
       CAST(cost AS DECIMAL(38, 8)) AS cost__sum
FROM facts_usd
