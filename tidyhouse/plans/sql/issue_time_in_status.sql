-- Seconds and periods that each issue spent in each status until the run.
WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), hs AS (
  SELECT issue_id, hi, histories[hi + 1] AS h FROM (SELECT issue_id, histories, unnest(range(len(histories))) AS hi FROM latest)
), changes AS (
  SELECT issue_id, h.created AS made, h.items[ii + 1] AS item,
    row_number() OVER (PARTITION BY issue_id ORDER BY h.created, hi, ii) AS n
  FROM (SELECT *, unnest(range(len(h.items))) AS ii FROM hs)
  WHERE h.items[ii + 1].field = 'status' AND h.created IS NOT NULL
), starts AS (
  SELECT l.issue_id, 0 AS n, l.created AS since, CASE WHEN c.n IS NULL THEN l.status ELSE c.item.from_string END AS status
  FROM latest l LEFT JOIN changes c ON c.issue_id = l.issue_id AND c.n = 1
  UNION ALL
  SELECT issue_id, n, greatest(made, created), item.to_string FROM changes JOIN latest USING (issue_id)
), spans AS (
  SELECT *, least(coalesce(lead(since) OVER (PARTITION BY issue_id ORDER BY n), ${as_of}), ${as_of}) AS until FROM starts
)
SELECT issue_id, key, s.status, count(*) AS periods, sum(epoch_us(until) - epoch_us(since)) / 1e6 AS seconds
FROM spans s JOIN latest USING (issue_id) WHERE since < ${as_of}
GROUP BY ALL
