-- History items where a field left a value.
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
)
SELECT issue_id, key, history_id, item_pos, changed_at, to_string FROM changes
WHERE field = ${backfill_field} AND from_string = ${backfill_from_value}
