WITH $_periods, $_usage_sets
SELECT DISTINCT period, product_id FROM paused
