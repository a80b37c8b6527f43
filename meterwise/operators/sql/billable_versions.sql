WITH $_periods, $_usage_sets
SELECT period, version_id, segment_id, product_id, created_at, inactive_at, paused_at, organization_id, cobalt_segment_id
FROM billable
