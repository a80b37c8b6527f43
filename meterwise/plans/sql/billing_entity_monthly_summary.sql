WITH ads AS ($__billing_entity_ad_monthly),
monthly AS ($__asin_count_by_month),
ents AS (
    SELECT o.id AS organization_id, e.id AS billing_entity_id
    FROM organization o JOIN organization e ON e.id = coalesce(o.agency_id, o.id)
),
usage_ AS (
    SELECT m.month, en.billing_entity_id, CAST(sum(m.asin_count) AS BIGINT) AS asin_usage
    FROM monthly m JOIN ents en ON en.organization_id = m.organization_id
    GROUP BY m.month, en.billing_entity_id
)
SELECT coalesce(u.month, a.month) AS month, coalesce(u.billing_entity_id, a.billing_entity_id) AS billing_entity_id,
       u.asin_usage, a.attributed_sales_14_day__sum, a.cost__sum
FROM usage_ u FULL OUTER JOIN ads a ON a.month = u.month AND a.billing_entity_id = u.billing_entity_id
