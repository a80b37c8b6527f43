periods AS (
    SELECT CAST(m AS DATE) AS period,
           CAST(m AS TIMESTAMP) AS lo,
           CAST(m AS TIMESTAMP) + INTERVAL 1 MONTH - INTERVAL 1 SECOND AS hi
    FROM generate_series(CAST(date_trunc('month', DATE '$start') AS TIMESTAMP),
                         CAST(date_trunc('month', DATE '$end') AS TIMESTAMP), INTERVAL 1 MONTH) AS t(m)
)
