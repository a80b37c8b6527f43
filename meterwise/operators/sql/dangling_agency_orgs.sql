SELECT id, name, agency_id
FROM organization o
WHERE agency_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM organization e WHERE e.id = o.agency_id)
