periods AS (
    SELECT CAST(d AS DATE) AS period, CAST(d AS TIMESTAMP) AS lo,
           CAST(d AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 SECOND AS hi
    FROM generate_series(CAST(DATE '$start' AS TIMESTAMP), CAST(DATE '$end' AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
)
