SELECT date, from_currency_id, to_currency_id, CAST(count(*) AS BIGINT) AS rate_rows,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM currency_conversion
GROUP BY date, from_currency_id, to_currency_id
HAVING count(*) > 1
