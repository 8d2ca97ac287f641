-- Ten new tags per user from tag-to-tag cosine similarity of users' tag scores.
WITH rows_w AS (SELECT DISTINCT uid, tags FROM user_tags WHERE dt = 'working'),
ent AS (
  SELECT uid, e, strpos(e, ':') AS c FROM (SELECT uid, unnest(string_split(tags, ',')) AS e FROM rows_w)
),
entries AS (
  SELECT uid, substr(e, 1, c - 1) AS tag, TRY_CAST(substr(e, c + 1) AS BIGINT) AS score
  FROM ent WHERE c > 0 AND regexp_full_match(substr(e, c + 1), '[0-9]+')
    AND TRY_CAST(substr(e, c + 1) AS BIGINT) IS NOT NULL
),
vocab AS (SELECT tag, (row_number() OVER (ORDER BY tag) - 1)::BIGINT AS tag_id FROM (SELECT DISTINCT tag FROM entries)),
r AS (SELECT uid, tag_id, sum(score)::DOUBLE AS rating FROM entries JOIN vocab USING (tag) GROUP BY uid, tag_id),
tot AS (SELECT tag_id, sum(rating * rating) AS ss FROM r GROUP BY tag_id),
pr AS (SELECT a.tag_id AS i, b.tag_id AS j, sum(a.rating * b.rating) AS dot
       FROM r a JOIN r b ON a.uid = b.uid AND a.tag_id <> b.tag_id GROUP BY 1, 2),
sim AS (SELECT i, j, dot / sqrt(ti.ss * tj.ss) AS s FROM pr JOIN tot ti ON ti.tag_id = i JOIN tot tj ON tj.tag_id = j),
sc AS (SELECT r.uid, sim.i AS tag_id, sum(sim.s * r.rating) AS score FROM r JOIN sim ON sim.j = r.tag_id GROUP BY 1, 2),
fresh AS (SELECT * FROM sc WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.uid = sc.uid AND r.tag_id = sc.tag_id))
SELECT uid, tag_id, tag, score, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY round(score, 9) DESC, tag_id) AS rank FROM fresh)
JOIN vocab USING (tag_id) WHERE rank <= 10
