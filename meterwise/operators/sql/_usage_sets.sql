v AS (
    SELECT sv.version_id, sv.segment_id, sv.product_id, sv.created_at, sv.inactive_at, sv.paused_at,
           s.organization_id, s.cobalt_segment_id
    FROM segment_version sv JOIN segment s ON sv.segment_id = s.id
    WHERE s.is_demo = 0
),
live AS (
    SELECT p.period, p.lo, p.hi, v.*
    FROM v JOIN periods p ON v.created_at <= p.hi AND (v.inactive_at IS NULL OR v.inactive_at > p.lo)
),
gone AS (
    SELECT DISTINCT p.period, v.product_id
    FROM v JOIN periods p ON v.inactive_at >= p.lo AND v.inactive_at <= p.hi
),
baseline AS (
    SELECT DISTINCT l.period, l.version_id
    FROM live l
    WHERE l.cobalt_segment_id IS NOT NULL
      AND l.created_at = (SELECT min(l2.created_at) FROM live l2
                          WHERE l2.period = l.period AND l2.segment_id = l.segment_id)
),
paused AS (
    SELECT l.*
    FROM live l
    WHERE l.paused_at < l.lo AND (l.inactive_at IS NULL OR l.inactive_at > l.hi)
      AND l.version_id NOT IN (SELECT b.version_id FROM baseline b WHERE b.period = l.period)
),
billable AS (
    SELECT l.*
    FROM live l
    WHERE l.organization_id IN (SELECT id FROM organization)
      AND l.product_id NOT IN (SELECT g.product_id FROM gone g WHERE g.period = l.period)
      AND NOT (l.product_id IN (SELECT p.product_id FROM paused p WHERE p.period = l.period)
               AND l.segment_id IN (SELECT p.segment_id FROM paused p WHERE p.period = l.period))
      AND l.version_id NOT IN (SELECT b.version_id FROM baseline b WHERE b.period = l.period)
)
