-- Users' tag scores as ratings keyed by tag id.
WITH rows_w AS (SELECT DISTINCT uid, tags FROM user_tags WHERE dt = 'working'),
ent AS (
  SELECT uid, e, strpos(e, ':') AS c FROM (SELECT uid, unnest(string_split(tags, ',')) AS e FROM rows_w)
),
entries AS (
  SELECT uid, substr(e, 1, c - 1) AS tag, TRY_CAST(substr(e, c + 1) AS BIGINT) AS score
  FROM ent WHERE c > 0 AND regexp_full_match(substr(e, c + 1), '[0-9]+')
    AND TRY_CAST(substr(e, c + 1) AS BIGINT) IS NOT NULL
),
vocab AS (SELECT tag, (row_number() OVER (ORDER BY tag) - 1)::BIGINT AS tag_id FROM (SELECT DISTINCT tag FROM entries))
SELECT uid, tag_id, sum(score)::DOUBLE AS rating FROM entries JOIN vocab USING (tag) GROUP BY uid, tag_id
