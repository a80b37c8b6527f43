WITH $_periods, $_usage_sets
SELECT '$mode' AS mode, p.period,
       EXISTS (SELECT 1 FROM gone g WHERE g.period = p.period AND g.product_id IS NULL) AS gone_has_null,
       EXISTS (SELECT 1 FROM baseline b WHERE b.period = p.period AND b.version_id IS NULL) AS baseline_has_null,
       EXISTS (SELECT 1 FROM paused x WHERE x.period = p.period AND x.product_id IS NULL) AS paused_has_null
FROM periods p
