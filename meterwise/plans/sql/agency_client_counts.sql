SELECT e.id AS billing_entity_id, any_value(e.name) AS billing_entity_name,
       CAST(count(*) AS BIGINT) AS client_orgs,
       CAST(count(*) FILTER (WHERE o.enabled = TRUE AND o.locked = 0) AS BIGINT) AS enabled_clients
FROM organization o JOIN organization e ON e.id = coalesce(o.agency_id, o.id)
GROUP BY e.id
