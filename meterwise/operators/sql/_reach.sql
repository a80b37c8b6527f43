$_entities,
facts_usd AS (
    SELECT f.report_date, f.campaign_id,
           sum(f.combined_attributed_sales_14_day * r.rate) AS sales,
           sum(f.cost * r.rate) AS cost
    FROM campaign_fact f
    JOIN currency_conversion r
      ON r.date = f.report_date AND r.from_currency_id = f.currency_code_id AND r.to_currency_id = '$currency'
    WHERE f.report_date BETWEEN DATE '$start' AND DATE '$end'
    GROUP BY f.report_date, f.campaign_id
),
cal_days AS (
    SELECT DISTINCT date AS day FROM calendar WHERE date BETWEEN DATE '$start' AND DATE '$end'
),
campaign_days AS (
    SELECT r.billing_entity_id, r.billing_entity_name, r.billing_entity_locked, d.day, r.campaign_id
    FROM reach r CROSS JOIN cal_days d
),
rollup AS (
    SELECT cd.billing_entity_id, cd.billing_entity_name, cd.billing_entity_locked, cd.day AS report_date_day,
           CAST(sum(fu.sales) AS DECIMAL(38, 8)) AS attributed_sales_14_day__sum,
           CAST(sum(fu.cost) AS DECIMAL(38, 8)) AS cost__sum
    FROM campaign_days cd
    LEFT JOIN facts_usd fu ON fu.campaign_id = cd.campaign_id AND fu.report_date = cd.day
    GROUP BY cd.billing_entity_id, cd.billing_entity_name, cd.billing_entity_locked, cd.day
)
