-- The value a field had on each issue at a past moment.
WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), hs AS (
  SELECT issue_id, key, hi, histories[hi + 1] AS h
  FROM (SELECT issue_id, key, histories, unnest(range(len(histories))) AS hi FROM latest)
), changes AS (
  SELECT issue_id, key, hi, h.history_id AS history_id, h.created AS changed_at, h.author AS author,
         CAST(ii AS INTEGER) AS item_pos, h.items[ii + 1].field AS field,
         h.items[ii + 1].from_string AS from_string, h.items[ii + 1].to_string AS to_string
  FROM (SELECT *, unnest(range(len(h.items))) AS ii FROM hs)
), sel AS (SELECT * FROM latest WHERE created <= ${field_as_of_at}),
c AS (SELECT * FROM changes WHERE field = ${field_as_of_field} AND changed_at IS NOT NULL),
b AS (SELECT issue_id, arg_max(to_string, (changed_at, hi, item_pos)) AS v FROM c
      WHERE changed_at <= ${field_as_of_at} GROUP BY issue_id),
a AS (SELECT issue_id, arg_min(from_string, (changed_at, hi, item_pos)) AS v FROM c
      WHERE changed_at > ${field_as_of_at} GROUP BY issue_id)
SELECT s.issue_id, s.key,
  CASE WHEN b.issue_id IS NOT NULL THEN b.v WHEN a.issue_id IS NOT NULL THEN a.v
       WHEN ${field_as_of_field} = 'priority' THEN s.priority.name END AS value,
  CASE WHEN b.issue_id IS NOT NULL THEN 'history' WHEN a.issue_id IS NOT NULL THEN 'before_first_change'
       ELSE 'current' END AS source
FROM sel s LEFT JOIN b ON b.issue_id = s.issue_id LEFT JOIN a ON a.issue_id = s.issue_id
