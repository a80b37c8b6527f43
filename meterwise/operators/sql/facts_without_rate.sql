SELECT f.report_date, f.currency_code_id, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(sum(f.combined_attributed_sales_14_day) AS DECIMAL(28, 2)) AS sales_native,
       CAST(sum(f.cost) AS DECIMAL(28, 2)) AS cost_native
FROM campaign_fact f
WHERE f.report_date BETWEEN DATE '$start' AND DATE '$end'
  AND NOT EXISTS (SELECT 1 FROM currency_conversion r
                  WHERE r.date = f.report_date AND r.from_currency_id = f.currency_code_id
                    AND r.to_currency_id = '$currency')
GROUP BY f.report_date, f.currency_code_id
