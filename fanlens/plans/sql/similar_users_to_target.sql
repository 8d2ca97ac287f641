-- Cosine of the most active user's ratings against every user.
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
t AS (SELECT "user" FROM r GROUP BY "user" ORDER BY count(*) DESC, "user" LIMIT 1),
tr AS (SELECT item, rating FROM r WHERE "user" = (SELECT "user" FROM t)),
nt AS (SELECT sqrt(sum(rating * rating)) AS n FROM tr),
nu AS (SELECT "user", sqrt(sum(rating * rating)) AS n FROM r GROUP BY "user"),
d AS (SELECT r."user", sum(r.rating * tr.rating) AS dot FROM r JOIN tr USING (item) GROUP BY 1)
SELECT nu."user", least(1.0, coalesce(dot / (nu.n * (SELECT n FROM nt)), 0.0)) AS similarity FROM nu LEFT JOIN d USING ("user")
