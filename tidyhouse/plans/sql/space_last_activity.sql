-- Newest modification and distinct content count of every space.
SELECT w.space_id, w.spacekey, w.status, max(c.lastmoddate) AS last_modified,
       count(DISTINCT c.content_id) AS content_count
FROM wiki_spaces w LEFT JOIN space_content c ON c.space_id = w.space_id
GROUP BY w.space_id, w.spacekey, w.status
