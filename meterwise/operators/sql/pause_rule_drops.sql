WITH $_periods, $_usage_sets
SELECT l.period, l.version_id, l.segment_id, l.product_id, l.created_at, l.inactive_at, l.paused_at, l.organization_id, l.cobalt_segment_id
FROM live l
WHERE l.organization_id IN (SELECT id FROM organization)
  AND (l.product_id NOT IN (SELECT g.product_id FROM gone g WHERE g.period = l.period)) IS TRUE
  AND (l.version_id NOT IN (SELECT b.version_id FROM baseline b WHERE b.period = l.period)) IS TRUE
  AND (NOT (l.product_id IN (SELECT p.product_id FROM paused p WHERE p.period = l.period)
            AND l.segment_id IN (SELECT p.segment_id FROM paused p WHERE p.period = l.period))) IS NOT TRUE
  AND NOT ((l.paused_at < l.lo AND (l.inactive_at IS NULL OR l.inactive_at > l.hi)
            AND l.version_id NOT IN (SELECT b.version_id FROM baseline b WHERE b.period = l.period)) IS TRUE)
