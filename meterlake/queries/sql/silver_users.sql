SELECT user_id, org_id, sha256(lower(trim(email, ' '))) AS email_hash, user_role, active, created_at, last_login,
    last_login < created_at AS flag_login_inconsistent
FROM org_users WHERE user_id IS NOT NULL
QUALIFY ingest_date = max(ingest_date) OVER ()
    AND row_number() OVER (PARTITION BY ingest_date, user_id ORDER BY source_file, line_no) = 1
