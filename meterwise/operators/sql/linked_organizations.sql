WITH RECURSIVE keys AS (
    SELECT organization_id, 'p' || profile_id AS shared FROM ($__active_org_profiles)
    WHERE organization_id IN (SELECT id FROM organization)
    UNION
    SELECT id, 's' || salesforce_id FROM organization WHERE regexp_matches(salesforce_id, '\S')
),
linked AS (
    SELECT DISTINCT a.organization_id AS one, b.organization_id AS other
    FROM keys a JOIN keys b ON a.shared = b.shared AND a.organization_id <> b.organization_id
),
reached AS (
    SELECT one, other FROM linked
    UNION
    SELECT r.one, l.other FROM reached r JOIN linked l ON l.one = r.other
),
grouped AS (SELECT one AS organization_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY one)
SELECT organization_id, group_id, group_size FROM grouped
