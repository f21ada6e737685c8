-- People with accounts in several directories of one application.
SELECT app, lower_user_name, list_sort(list(DISTINCT directory_id)) AS directories, count(*) AS accounts,
       count(*) FILTER (WHERE active = 'T') AS active_accounts
FROM accounts GROUP BY app, lower_user_name HAVING count(DISTINCT directory_id) >= 2
