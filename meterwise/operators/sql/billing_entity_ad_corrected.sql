WITH $_reach,
reported AS (SELECT * FROM rollup WHERE attributed_sales_14_day__sum > 0 OR cost__sum > 0),
delivered AS (SELECT DISTINCT * FROM campaign_fact WHERE report_date BETWEEN DATE '$start' AND DATE '$end'),
kept AS (
    SELECT * FROM delivered
    QUALIFY rank() OVER (PARTITION BY campaign_id, ad_group_id, report_date ORDER BY loaded_at DESC NULLS LAST) = 1
),
lowest AS (
    SELECT date, from_currency_id, min(rate) AS rate FROM currency_conversion
    WHERE to_currency_id = '$currency' GROUP BY date, from_currency_id
),
corrected AS (
    SELECT r.billing_entity_id, k.report_date AS report_date_day,
           CAST(sum(k.combined_attributed_sales_14_day * l.rate) AS DECIMAL(38, 8)) AS sales,
           CAST(sum(k.cost * l.rate) AS DECIMAL(38, 8)) AS cost
    FROM kept k
    ASOF LEFT JOIN lowest l ON l.from_currency_id = k.currency_code_id AND k.report_date >= l.date
    JOIN (SELECT DISTINCT billing_entity_id, campaign_id FROM reach) r ON r.campaign_id = k.campaign_id
    GROUP BY r.billing_entity_id, k.report_date
)
SELECT billing_entity_id, report_date_day, p.attributed_sales_14_day__sum AS reported_sales, p.cost__sum AS reported_cost,
       c.sales AS corrected_sales, c.cost AS corrected_cost
FROM reported p FULL JOIN corrected c USING (billing_entity_id, report_date_day)
WHERE p.billing_entity_name IS NOT NULL OR p.attributed_sales_14_day__sum IS NOT NULL OR p.cost__sum IS NOT NULL
   OR c.sales > 0 OR c.cost > 0
