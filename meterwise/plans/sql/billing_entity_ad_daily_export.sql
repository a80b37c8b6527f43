WITH $_reach
SELECT billing_entity_id, billing_entity_name, billing_entity_locked, report_date_day,
       attributed_sales_14_day__sum, cost__sum
FROM rollup
WHERE attributed_sales_14_day__sum > 0 OR cost__sum > 0
