WITH $_periods, $_usage_sets
SELECT period, version_id FROM baseline
