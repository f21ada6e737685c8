-- Latest seat count per instance and product over all landed responses.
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
)
SELECT instance, product, arg_max(seats, (captured_at, snapshot_id)) AS seats,
  arg_max(captured_at, (captured_at, snapshot_id)) AS captured_at
FROM usage WHERE seats IS NOT NULL AND product IS NOT NULL GROUP BY instance, product
