WITH $_periods, $_usage_sets
SELECT DISTINCT period, segment_id FROM paused
