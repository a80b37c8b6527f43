WITH $_periods, $_usage_sets
SELECT period, product_id FROM gone
