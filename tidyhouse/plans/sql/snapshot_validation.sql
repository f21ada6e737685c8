-- Archived responses that yield no seat count or expiry date.
WITH parsed AS (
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
seat_bad AS (
  SELECT DISTINCT snapshot_id FROM parsed p WHERE kind = 'codehost_users' AND NOT (jv AND json_type(jb) = 'OBJECT'
    AND coalesce(json_type(jb, '$$.size') IN ('BIGINT', 'UBIGINT'), false))
  UNION SELECT snapshot_id FROM parsed WHERE kind = 'wiki_users'
    AND NOT coalesce(regexp_full_match(CASE WHEN regexp_matches(ptag, '(?i)\sdata-totalsize\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))')
    THEN regexp_extract(ptag, '(?i)\sdata-totalsize\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 1)
      || regexp_extract(ptag, '(?i)\sdata-totalsize\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 2)
      || regexp_extract(ptag, '(?i)\sdata-totalsize\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 3) END, '[0-9]{1,18}'), false)
  UNION SELECT snapshot_id FROM roles WHERE NOT coalesce(is_arr, false) OR NOT coalesce(list_bool_and(list_transform(range(CAST(json_array_length(jb) AS BIGINT)),
      lambda i: coalesce(json_type(jb, '$$[' || i || '].userCount') IN ('BIGINT', 'UBIGINT'), false))), true)
)
SELECT s.snapshot_id, s.instance, s.kind,
  CASE WHEN s.kind NOT IN ('codehost_users', 'tracker_roles', 'wiki_users', 'codehost_license', 'tracker_license') THEN 'unknown_kind'
       WHEN s.http_status <> 200 THEN 'http_error'
       WHEN s.snapshot_id IN (SELECT snapshot_id FROM seat_bad) THEN 'unparseable'
       WHEN s.snapshot_id IN (SELECT snapshot_id FROM dated WHERE t IS NULL) THEN 'unparseable'
       WHEN s.snapshot_id IN (SELECT snapshot_id FROM dated WHERE d IS NULL) THEN 'bad_date' END AS problem
FROM snapshots s WHERE problem IS NOT NULL
