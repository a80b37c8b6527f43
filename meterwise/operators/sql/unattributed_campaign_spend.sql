WITH $_reach,
orphan AS (
    SELECT f.* FROM campaign_fact f
    WHERE f.report_date BETWEEN DATE '$start' AND DATE '$end'
      AND f.campaign_id NOT IN (SELECT campaign_id FROM reach)
),
counts AS (
    SELECT report_date, CAST(count(*) AS BIGINT) AS fact_rows, CAST(count(DISTINCT campaign_id) AS BIGINT) AS campaigns
    FROM orphan GROUP BY report_date
),
sums AS (
    SELECT o.report_date,
           CAST(sum(o.combined_attributed_sales_14_day * r.rate) AS DECIMAL(38, 8)) AS attributed_sales_14_day__sum,
           CAST(sum(o.cost * r.rate) AS DECIMAL(38, 8)) AS cost__sum
    FROM orphan o JOIN currency_conversion r
      ON r.date = o.report_date AND r.from_currency_id = o.currency_code_id AND r.to_currency_id = '$currency'
    GROUP BY o.report_date
)
SELECT c.report_date, c.fact_rows, c.campaigns, s.attributed_sales_14_day__sum, s.cost__sum
FROM counts c LEFT JOIN sums s ON s.report_date = c.report_date
