-- Replies to every bot command, with values as of the event.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM chat_events), ment AS (
  SELECT event_id, instance, poll_id, channel, event_ts, received_at,
    regexp_replace(split_part(substr(text, length(${bot_id}) + 4), chr(10), 1), '^\s+|\s+$$', '', 'g') AS command
  FROM ev WHERE type = 'message' AND NOT has_subtype AND text IS NOT NULL
    AND starts_with(text, '<@' || ${bot_id} || '>')
), parsed AS (
  SELECT *, json_valid(body) AS jv, CASE WHEN json_valid(body) THEN body END AS jb,
    CASE WHEN regexp_matches(body, '(?i)<p(\s[^>]*)?/?>') THEN regexp_extract(body, '(?i)<p(\s[^>]*)?/?>', 0) END AS ptag
  FROM snapshots WHERE kind IN ('codehost_users', 'tracker_roles', 'wiki_users')
), roles AS (
  SELECT *, jv AND json_type(jb) = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(range(CAST(json_array_length(jb) AS BIGINT)),
        lambda i: json_type(jb, '$$[' || i || ']') = 'OBJECT')), true) AS is_arr
  FROM parsed WHERE kind = 'tracker_roles'
), usage AS (
  SELECT snapshot_id, instance, captured_at, 'codehost' AS product,
    CASE WHEN http_status = 200 AND jv AND json_type(jb) = 'OBJECT' AND json_type(jb, '$$.size') IN ('BIGINT', 'UBIGINT')
      THEN CAST(json_extract(jb, '$$.size') AS BIGINT) END AS seats
  FROM parsed WHERE kind = 'codehost_users'
  UNION ALL
  SELECT snapshot_id, instance, captured_at, 'wiki',
    CASE WHEN http_status = 200 AND regexp_full_match(CASE WHEN regexp_matches(ptag, '(?i)\sdata-totalsize\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))')
    THEN regexp_extract(ptag, '(?i)\sdata-totalsize\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 1)
      || regexp_extract(ptag, '(?i)\sdata-totalsize\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 2)
      || regexp_extract(ptag, '(?i)\sdata-totalsize\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 3) END, '[0-9]{1,18}')
      THEN CAST(CASE WHEN regexp_matches(ptag, '(?i)\sdata-totalsize\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))')
    THEN regexp_extract(ptag, '(?i)\sdata-totalsize\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 1)
      || regexp_extract(ptag, '(?i)\sdata-totalsize\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 2)
      || regexp_extract(ptag, '(?i)\sdata-totalsize\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 3) END AS BIGINT) END
  FROM parsed WHERE kind = 'wiki_users'
  UNION ALL
  SELECT snapshot_id, instance, captured_at, NULL, NULL FROM roles WHERE NOT is_arr
  UNION ALL
  SELECT snapshot_id, instance, captured_at,
    coalesce(json_extract_string(jb, '$$[' || i || '].key'), 'role_' || i),
    CASE WHEN http_status = 200 AND json_type(jb, '$$[' || i || '].userCount') IN ('BIGINT', 'UBIGINT')
      THEN CAST(json_extract(jb, '$$[' || i || '].userCount') AS BIGINT) END
  FROM (SELECT *, unnest(range(CAST(json_array_length(jb) AS BIGINT))) AS i FROM roles WHERE is_arr)
), raw AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS jb, CASE WHEN regexp_matches(body, '(?i)<time(\s[^>]*)?/?>') THEN regexp_extract(body, '(?i)<time(\s[^>]*)?/?>', 0) END AS ttag,
    CASE WHEN json_valid(body) AND json_type(jb) = 'OBJECT' THEN json_extract_string(jb, '$$.expiryDateString') END AS js
  FROM snapshots WHERE kind IN ('codehost_license', 'tracker_license')
), txt AS (
  SELECT *, CASE WHEN kind = 'codehost_license' THEN CASE WHEN regexp_matches(ttag, '(?i)\stitle\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))')
    THEN regexp_extract(ttag, '(?i)\stitle\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 1)
      || regexp_extract(ttag, '(?i)\stitle\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 2)
      || regexp_extract(ttag, '(?i)\stitle\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 3) END ELSE js END AS t FROM raw
), dated AS (
  SELECT *, CASE
    WHEN kind = 'codehost_license' THEN
      CASE WHEN regexp_full_match(array_to_string(string_split(t, ' ')[1:3], ' '), '[0-9]{1,2} [A-Za-z]+ [0-9]{4}')
        THEN CAST(try_strptime(array_to_string(string_split(t, ' ')[1:3], ' '), '%d %B %Y') AS DATE) END
    ELSE CASE WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
      CAST(try_strptime(
        CAST(CASE WHEN CAST(string_split(t, '/')[3] AS INTEGER) >= 69 THEN 1900 ELSE 2000 END + CAST(string_split(t, '/')[3] AS INTEGER) AS VARCHAR)
        || '-' || string_split(t, '/')[1] || '-' || string_split(t, '/')[2], '%Y-%m-%d') AS DATE) END
  END AS d FROM txt
), days AS (
  SELECT snapshot_id, instance, captured_at, kind, CASE WHEN http_status = 200 THEN d END AS expiry,
    CAST(date_diff('day', CAST(timezone('UTC', captured_at) AS DATE), CASE WHEN http_status = 200 THEN d END) AS INTEGER) AS days_left
  FROM dated
),
seat_f AS (
  SELECT instance, product, captured_at, arg_max(seats, snapshot_id) AS v FROM usage
  WHERE seats IS NOT NULL GROUP BY ALL
), exp_f AS (
  SELECT instance, kind, captured_at, arg_max(expiry, snapshot_id) AS v FROM days
  WHERE expiry IS NOT NULL GROUP BY ALL
),
routed AS (SELECT event_id, instance, channel, event_ts, CASE WHEN starts_with(command, 'bitbucket license') THEN 'codehost'
    WHEN starts_with(command, 'jira license') THEN 'tracker'
    WHEN starts_with(command, 'confluence license') THEN 'wiki'
    WHEN starts_with(command, 'license') THEN 'all'
    WHEN starts_with(command, 'expiration date') THEN 'expiry' ELSE 'help' END AS route FROM ment WHERE command <> ''),
valued AS (
  SELECT r.*, c.v AS codehost_seats, t.v AS tracker_software_seats, w.v AS wiki_seats, x.v AS codehost_expiry
  FROM routed r
  ASOF LEFT JOIN (SELECT * FROM seat_f WHERE product = 'codehost') c ON c.instance = r.instance AND r.event_ts >= c.captured_at
  ASOF LEFT JOIN (SELECT * FROM seat_f WHERE product = 'tracker-software') t ON t.instance = r.instance AND r.event_ts >= t.captured_at
  ASOF LEFT JOIN (SELECT * FROM seat_f WHERE product = 'wiki') w ON w.instance = r.instance AND r.event_ts >= w.captured_at
  ASOF LEFT JOIN (SELECT * FROM exp_f WHERE kind = 'codehost_license') x ON x.instance = r.instance AND r.event_ts >= x.captured_at
)
SELECT event_id, instance, channel, route, CASE route
    WHEN 'codehost' THEN 'Count of Bitbucket licenses: ' || coalesce(CAST(codehost_seats AS VARCHAR), 'None')
    WHEN 'tracker' THEN 'Count of Jira Software licenses: ' || coalesce(CAST(tracker_software_seats AS VARCHAR), 'None')
    WHEN 'wiki' THEN 'Count of Confluence licenses: ' || coalesce(CAST(wiki_seats AS VARCHAR), 'None')
    WHEN 'all' THEN 'Count of Confluence licenses: ' || coalesce(CAST(wiki_seats AS VARCHAR), 'None') || chr(10) || ' Count of Jira licenses: '
      || coalesce(CAST(tracker_software_seats AS VARCHAR), 'None') || chr(10) || ' Count of Bitbucket licenses: ' || coalesce(CAST(codehost_seats AS VARCHAR), 'None')
    WHEN 'expiry' THEN replace(${chat_expiry_template}, '{n}',
      coalesce(CAST(date_diff('day', CAST(timezone('UTC', event_ts) AS DATE), codehost_expiry) AS VARCHAR), 'None'))
    ELSE 'Not sure what you mean. Try *(''bitbucket license'', ''jira license'', ''confluence license'', ''license'', ''expiration date'')*.' END AS text FROM valued
