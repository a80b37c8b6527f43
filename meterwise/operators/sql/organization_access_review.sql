WITH asked AS (
    SELECT o.id AS organization_id, c.codename
    FROM organization o CROSS JOIN (SELECT DISTINCT codename FROM permission_grant WHERE codename IS NOT NULL) c
),
answered AS (
    SELECT organization_id, codename,
           EXISTS (SELECT 1 FROM permission_grant g
                   WHERE g.grantee_kind = 'organization' AND g.grantee_id = organization_id AND g.codename = asked.codename) AS direct,
           (SELECT count(DISTINCT m.group_id) FROM organization_group_members m
            JOIN permission_grant g ON g.grantee_kind = 'group' AND g.grantee_id = m.group_id
            WHERE m.organization_id = asked.organization_id AND g.codename = asked.codename) AS groups,
           EXISTS (SELECT 1 FROM permission_grant g WHERE g.grantee_id = organization_id AND g.codename = asked.codename) AS reported
    FROM asked
)
SELECT organization_id, codename, direct, groups, reported FROM answered WHERE direct OR reported OR groups > 0
