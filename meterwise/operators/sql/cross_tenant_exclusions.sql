WITH $_periods_month, $_usage_sets,
own_gone AS (
    SELECT DISTINCT p.period, v.organization_id, v.product_id
    FROM v JOIN periods p ON v.inactive_at >= p.lo AND v.inactive_at <= p.hi
),
own_baseline AS (
    SELECT DISTINCT l.period, l.organization_id, l.version_id
    FROM live l
    WHERE l.cobalt_segment_id IS NOT NULL
      AND l.created_at = (SELECT min(l2.created_at) FROM live l2
                          WHERE l2.period = l.period AND l2.segment_id = l.segment_id)
),
own_paused AS (
    SELECT l.*
    FROM live l
    WHERE l.paused_at < l.lo AND (l.inactive_at IS NULL OR l.inactive_at > l.hi)
      AND l.version_id NOT IN (SELECT b.version_id FROM own_baseline b
                               WHERE b.period = l.period AND b.organization_id = l.organization_id)
),
own_billable AS (
    SELECT DISTINCT l.period, l.organization_id, l.product_id
    FROM live l
    WHERE l.organization_id IN (SELECT id FROM organization)
      AND l.product_id IS NOT NULL
      AND l.product_id NOT IN (SELECT g.product_id FROM own_gone g WHERE g.period = l.period AND g.organization_id = l.organization_id)
      AND NOT (l.product_id IN (SELECT p.product_id FROM own_paused p WHERE p.period = l.period AND p.organization_id = l.organization_id)
               AND l.segment_id IN (SELECT p.segment_id FROM own_paused p WHERE p.period = l.period AND p.organization_id = l.organization_id))
      AND l.version_id NOT IN (SELECT b.version_id FROM own_baseline b WHERE b.period = l.period AND b.organization_id = l.organization_id)
)
SELECT o.period AS month, o.organization_id, o.product_id
FROM own_billable o
WHERE NOT EXISTS (SELECT 1 FROM billable b
                  WHERE b.period = o.period AND b.organization_id = o.organization_id AND b.product_id = o.product_id)
