WITH history AS (SELECT DISTINCT * FROM organization_history),
current_state AS (
    SELECT id AS organization_id, DATE '$today' AS valid_from,
           agency_id, enabled, locked, asin_cap, sov_keyword_cap, ad_account_cap, dashboard_cap, user_cap
    FROM organization
),
changed AS (
    SELECT * FROM current_state c
    WHERE NOT EXISTS (
        SELECT 1 FROM history h
        WHERE h.organization_id = c.organization_id
          AND h.valid_from = (SELECT max(valid_from) FROM history l WHERE l.organization_id = c.organization_id AND l.valid_from <= DATE '$today')
          AND (h.agency_id, h.enabled, h.locked, h.asin_cap, h.sov_keyword_cap, h.ad_account_cap, h.dashboard_cap, h.user_cap)
              IS NOT DISTINCT FROM
              (c.agency_id, c.enabled, c.locked, c.asin_cap, c.sov_keyword_cap, c.ad_account_cap, c.dashboard_cap, c.user_cap)
    )
)
SELECT * FROM history h
WHERE NOT (h.valid_from = DATE '$today' AND h.organization_id IN (SELECT organization_id FROM changed))
UNION ALL
SELECT * FROM changed
