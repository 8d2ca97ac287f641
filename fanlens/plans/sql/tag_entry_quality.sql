-- Per tag snapshot: list and entry validation counts.
WITH r AS (SELECT row_number() OVER () AS rid, dt, tags FROM user_tags),
e AS (
  SELECT rid, dt, e, pos, strpos(e, ':') AS c
  FROM (SELECT rid, dt, unnest(string_split(tags, ',')) AS e, generate_subscripts(string_split(tags, ','), 1) AS pos FROM r)
  WHERE e <> ''
),
v AS (
  SELECT rid, dt, pos, c > 0 AND regexp_full_match(substr(e, c + 1), '[0-9]+') AND TRY_CAST(substr(e, c + 1) AS BIGINT) IS NOT NULL AS ok,
         CASE WHEN c > 0 THEN substr(e, 1, c - 1) END AS tag FROM e
),
rep AS (SELECT dt, count(*) - count(DISTINCT (rid, tag)) AS n FROM v WHERE ok GROUP BY dt),
agg AS (SELECT dt, count(*) AS entries, count(*) FILTER (WHERE ok) AS valid FROM v GROUP BY dt),
rows_ AS (SELECT dt, count(*) AS rows, count(*) FILTER (WHERE tags IS NULL) AS null_lists,
                 count(*) FILTER (WHERE tags = '') AS empty_lists FROM user_tags GROUP BY dt)
SELECT dt, rows::BIGINT AS rows, null_lists::BIGINT AS null_lists, empty_lists::BIGINT AS empty_lists,
       coalesce(entries, 0)::BIGINT AS entries, coalesce(valid, 0)::BIGINT AS valid,
       (coalesce(entries, 0) - coalesce(valid, 0))::BIGINT AS invalid, coalesce(rep.n, 0)::BIGINT AS repeated_tags
FROM rows_ LEFT JOIN agg USING (dt) LEFT JOIN rep USING (dt)
