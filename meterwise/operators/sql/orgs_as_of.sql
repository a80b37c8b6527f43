WITH $_entities
SELECT CAST(d AS DATE) AS day, o.id AS organization_id, r.billing_entity_id
FROM generate_series(CAST(DATE '$start' AS TIMESTAMP), CAST(DATE '$end' AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
JOIN organization o ON o.created_date <= CAST(d AS DATE)
JOIN resolved r ON r.organization_id = o.id
