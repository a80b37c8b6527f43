WITH $_entities
SELECT campaign_id, CAST(count(DISTINCT billing_entity_id) AS BIGINT) AS entities
FROM reach
GROUP BY campaign_id
HAVING count(DISTINCT billing_entity_id) > 1
