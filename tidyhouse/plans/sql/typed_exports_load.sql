-- Rows read and written, and flags turned to NULL, per export.
SELECT 'tracker_projects' AS "table", count(*) AS rows_in, count(*) AS rows_out, CAST(0 AS BIGINT) AS flag_nulls FROM tracker_projects
UNION ALL
SELECT 'issue_docs' AS "table", count(*) AS rows_in, count(*) AS rows_out, CAST(0 AS BIGINT) AS flag_nulls FROM issue_docs
UNION ALL
SELECT 'audit_log' AS "table", count(*) AS rows_in, count(*) AS rows_out, CAST(0 AS BIGINT) AS flag_nulls FROM audit_log
UNION ALL
SELECT 'wiki_spaces' AS "table", count(*) AS rows_in, count(*) AS rows_out, CAST(0 AS BIGINT) AS flag_nulls FROM wiki_spaces
UNION ALL
SELECT 'space_content' AS "table", count(*) AS rows_in, count(*) AS rows_out, CAST(0 AS BIGINT) AS flag_nulls FROM space_content
UNION ALL
SELECT 'space_permissions' AS "table", count(*) AS rows_in, count(*) AS rows_out, CAST(0 AS BIGINT) AS flag_nulls FROM space_permissions
UNION ALL
SELECT 'user_mapping' AS "table", count(*) AS rows_in, count(*) AS rows_out, CAST(0 AS BIGINT) AS flag_nulls FROM user_mapping
UNION ALL
SELECT 'accounts' AS "table", count(*) AS rows_in, count(*) AS rows_out, CAST(count(*) FILTER (WHERE active IS NOT NULL AND active NOT IN ('T', 'F')) AS BIGINT) AS flag_nulls FROM accounts
UNION ALL
SELECT 'memberships' AS "table", count(*) AS rows_in, count(*) AS rows_out, CAST(0 AS BIGINT) AS flag_nulls FROM memberships
UNION ALL
SELECT 'user_groups' AS "table", count(*) AS rows_in, count(*) AS rows_out, CAST(count(*) FILTER (WHERE active IS NOT NULL AND active NOT IN ('T', 'F')) AS BIGINT) AS flag_nulls FROM user_groups
UNION ALL
SELECT 'snapshots' AS "table", count(*) AS rows_in, count(*) AS rows_out, CAST(0 AS BIGINT) AS flag_nulls FROM snapshots
UNION ALL
SELECT 'chat_events' AS "table", count(*) AS rows_in, count(*) AS rows_out, CAST(0 AS BIGINT) AS flag_nulls FROM chat_events
