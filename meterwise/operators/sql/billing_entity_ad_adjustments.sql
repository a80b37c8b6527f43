WITH earlier AS (
    WITH campaign_fact AS (
        SELECT * FROM main.campaign_fact WHERE loaded_at IS NULL OR loaded_at <= TIMESTAMP '$cutoff'
    ), $_reach
    SELECT billing_entity_id, report_date_day, attributed_sales_14_day__sum AS sales, cost__sum AS cost
    FROM rollup WHERE attributed_sales_14_day__sum > 0 OR cost__sum > 0
),
later AS (
    WITH $_reach
    SELECT billing_entity_id, report_date_day, attributed_sales_14_day__sum AS sales, cost__sum AS cost
    FROM rollup WHERE attributed_sales_14_day__sum > 0 OR cost__sum > 0
)
SELECT billing_entity_id, report_date_day, e.sales AS sales_before, e.cost AS cost_before,
       l.sales AS sales_after, l.cost AS cost_after,
       coalesce(l.sales, 0) - coalesce(e.sales, 0) AS sales_change, coalesce(l.cost, 0) - coalesce(e.cost, 0) AS cost_change
FROM earlier e FULL JOIN later l USING (billing_entity_id, report_date_day)
WHERE e.sales IS DISTINCT FROM l.sales OR e.cost IS DISTINCT FROM l.cost
