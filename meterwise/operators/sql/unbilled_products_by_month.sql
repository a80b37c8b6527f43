WITH $_periods_month, $_usage_sets,
own AS (
    SELECT l.period, l.organization_id, l.product_id,
           EXISTS (SELECT 1 FROM gone g WHERE g.period = l.period AND g.product_id = l.product_id) AS deactivated,
           EXISTS (SELECT 1 FROM paused p WHERE p.period = l.period AND p.segment_id = l.segment_id)
           AND EXISTS (SELECT 1 FROM paused p WHERE p.period = l.period AND coalesce(p.product_id, l.product_id) = l.product_id) AS paused,
           EXISTS (SELECT 1 FROM baseline b WHERE b.period = l.period AND b.version_id = l.version_id) AS baseline,
           EXISTS (SELECT 1 FROM gone g WHERE g.period = l.period AND g.product_id IS NULL) AS month_void
    FROM live l
    WHERE l.product_id IS NOT NULL AND l.organization_id IN (SELECT id FROM organization)
)
SELECT o.period AS month, o.organization_id, o.product_id, bool_or(o.deactivated) AS deactivated,
       bool_or(o.paused) AS paused, bool_or(o.baseline) AS baseline, bool_or(o.month_void) AS month_void
FROM own o
WHERE NOT EXISTS (SELECT 1 FROM billable b WHERE b.period = o.period AND b.organization_id = o.organization_id
                                             AND b.product_id = o.product_id)
GROUP BY o.period, o.organization_id, o.product_id
