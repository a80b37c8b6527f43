SELECT DISTINCT grantee_id AS holder_id
FROM permission_grant
WHERE codename = '$codename'
