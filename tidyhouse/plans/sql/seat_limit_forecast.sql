-- When the tracker's seats in use reach the licensed number, by a least-squares line over the last year.
WITH bodies AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM snapshots
  WHERE kind IN ('tracker_roles', 'tracker_license') AND http_status = 200
), roles AS (
  SELECT *, unnest(CAST(json_extract(jb, '$$[*]') AS JSON[])) AS role FROM bodies
  WHERE kind = 'tracker_roles' AND json_type(jb) = 'ARRAY'
), daily AS (
  SELECT instance, CAST(timezone('UTC', captured_at) AS DATE) AS day,
    arg_max(CAST(role->>'$$.userCount' AS BIGINT), (captured_at, snapshot_id)) AS seats
  FROM roles WHERE role->>'$$.key' = 'tracker-software' AND json_type(role, '$$.userCount') IN ('BIGINT', 'UBIGINT')
  GROUP BY ALL
), points AS (
  SELECT instance, seats, date_diff('day', CAST(timezone('UTC', ${as_of}) AS DATE), day) AS x FROM daily
  WHERE x BETWEEN -${forecast_window_days} AND -1
), sums AS (
  SELECT instance, avg(x) AS mx, avg(seats) AS my, sum(x * x) / count(*) AS xx, sum(x * seats) / count(*) AS xy
  FROM points GROUP BY instance HAVING count(*) >= 2
), lines AS (
  SELECT instance, (xy - mx * my) / (xx - mx * mx) AS per_day, my - per_day * mx AS seats_now FROM sums
), limits AS (
  SELECT instance, arg_max(CAST(json_extract(jb, '$$.maximumNumberOfUsers') AS BIGINT), (captured_at, snapshot_id)) AS seat_limit
  FROM bodies
  WHERE kind = 'tracker_license' AND json_type(jb, '$$.maximumNumberOfUsers') IN ('BIGINT', 'UBIGINT')
    AND CAST(timezone('UTC', captured_at) AS DATE) < CAST(timezone('UTC', ${as_of}) AS DATE)
  GROUP BY instance
)
SELECT instance, seat_limit, seats_now, per_day,
  CASE WHEN seats_now >= seat_limit THEN 0.0 WHEN per_day >= 0.000001 THEN (seat_limit - seats_now) / per_day END AS days_left
FROM lines LEFT JOIN limits USING (instance)
