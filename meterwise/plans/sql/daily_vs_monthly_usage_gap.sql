WITH daily AS ($__asin_count_as_of),
monthly AS ($__asin_count_by_month),
days AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series(CAST(DATE '$start' AS TIMESTAMP), CAST(DATE '$end' AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
),
monthly_days AS (
    SELECT days.day, m.organization_id, m.asin_count
    FROM days JOIN monthly m ON m.month = CAST(date_trunc('month', days.day) AS DATE)
)
SELECT coalesce(d.day, md.day) AS day, coalesce(d.organization_id, md.organization_id) AS organization_id,
       d.asin_count AS daily_count, md.asin_count AS monthly_count
FROM daily d FULL OUTER JOIN monthly_days md ON md.day = d.day AND md.organization_id = d.organization_id
