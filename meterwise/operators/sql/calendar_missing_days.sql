SELECT CAST(d AS DATE) AS day
FROM generate_series(CAST(DATE '$start' AS TIMESTAMP), CAST(DATE '$end' AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT date FROM calendar)
