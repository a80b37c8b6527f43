WITH rows_ AS (
    SELECT sv.*, sv.segment_id IN (SELECT id FROM segment) AS known FROM segment_version sv
)
SELECT version_id, segment_id, product_id, created_at, inactive_at, 'null_product' AS issue FROM rows_ WHERE product_id IS NULL
UNION ALL
SELECT version_id, segment_id, product_id, created_at, inactive_at, 'untrimmed_product' FROM rows_
WHERE product_id <> regexp_replace(product_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$$', '', 'g')
UNION ALL
SELECT version_id, segment_id, product_id, created_at, inactive_at, 'lowercase_product' FROM rows_ WHERE regexp_matches(product_id, '[a-z]')
UNION ALL
SELECT version_id, segment_id, product_id, created_at, inactive_at, 'ends_before_start' FROM rows_ WHERE inactive_at < created_at
UNION ALL
SELECT version_id, segment_id, product_id, created_at, inactive_at, 'unknown_segment' FROM rows_ WHERE NOT known
