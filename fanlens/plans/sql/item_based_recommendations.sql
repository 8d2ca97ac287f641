-- Top ten items per user from item cosine times own ratings.
WITH p AS (
  SELECT line, string_split(line, ',') AS f FROM rating_lines
),
v AS (
  SELECT DISTINCT TRY_CAST(f[1] AS BIGINT) AS "user", f[2] AS item, TRY_CAST(f[3] AS DOUBLE) AS rating
  FROM p
  WHERE line <> '' AND len(f) = 3 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND f[2] <> '' AND regexp_full_match(f[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
    AND isfinite(TRY_CAST(f[3] AS DOUBLE))
),
r AS (SELECT "user", item, sum(rating) AS rating FROM v GROUP BY "user", item),
pr AS (
  SELECT a.item AS i, b.item AS j, count(*) AS n, sum(a.rating * b.rating) AS dot,
         sum((a.rating - b.rating) * (a.rating - b.rating)) AS sqd
  FROM r a JOIN r b ON a."user" = b."user" AND a.item <> b.item GROUP BY 1, 2
),
tot AS (SELECT item, count(*) AS cnt, sum(rating * rating) AS ss FROM r GROUP BY item),
sim AS (SELECT i, j, dot / sqrt(ti.ss * tj.ss) AS s FROM pr JOIN tot ti ON ti.item = i JOIN tot tj ON tj.item = j),
sc AS (SELECT r."user", sim.i AS item, sum(sim.s * r.rating) AS score FROM r JOIN sim ON sim.j = r.item GROUP BY 1, 2)
SELECT "user", item, score, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY round(score, 9) DESC, item) AS rank FROM sc) WHERE rank <= 10
