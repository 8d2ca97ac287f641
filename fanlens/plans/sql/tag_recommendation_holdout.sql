-- Rank of every user's hidden strongest tag among cosine recommendations and among popular tags.
WITH r AS MATERIALIZED (SELECT * FROM ({{tag_rating_encoding}})),
h AS MATERIALIZED (
  SELECT uid, tag_id, rating FROM r
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY rating DESC, tag_id) = 1 AND count(*) OVER (PARTITION BY uid) >= 2
),
t AS MATERIALIZED (SELECT * FROM r ANTI JOIN h USING (uid, tag_id)),
norms AS (SELECT tag_id, sum(rating * rating) AS ss FROM t GROUP BY tag_id),
dots AS (SELECT a.tag_id AS i, b.tag_id AS j, sum(a.rating * b.rating) AS dot FROM t a JOIN t b ON a.uid = b.uid AND a.tag_id <> b.tag_id GROUP BY ALL),
sims AS MATERIALIZED (
  SELECT i, j, dot / sqrt(x.ss * y.ss) AS s FROM dots JOIN norms x ON x.tag_id = i JOIN norms y ON y.tag_id = j WHERE x.ss * y.ss > 0
),
scores AS (SELECT uid, i AS tag_id, sum(s * rating) AS score FROM t JOIN sims ON j = t.tag_id GROUP BY ALL),
recs AS (
  SELECT uid, tag_id, row_number() OVER (PARTITION BY uid ORDER BY round(score, 9) DESC, tag_id) AS rank
  FROM scores ANTI JOIN t USING (uid, tag_id)
),
popular AS (SELECT tag_id, count(*) AS n FROM t GROUP BY tag_id),
suggested AS (
  SELECT h.uid, p.tag_id, row_number() OVER (PARTITION BY h.uid ORDER BY n DESC, p.tag_id) AS popular_rank
  FROM h CROSS JOIN popular p WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.uid = h.uid AND t.tag_id = p.tag_id)
)
SELECT uid, tag_id, rating, CASE WHEN rank <= 10 THEN rank END::INTEGER AS rank,
       CASE WHEN popular_rank <= 10 THEN popular_rank END::INTEGER AS popular_rank
FROM h LEFT JOIN recs USING (uid, tag_id) LEFT JOIN suggested USING (uid, tag_id)
