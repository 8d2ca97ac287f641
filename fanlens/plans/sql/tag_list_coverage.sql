-- Per tag snapshot: valid entries, those whose tag is in the vocabulary, tags outside it and unused ones.
WITH r AS (SELECT DISTINCT dt, uid, tags FROM user_tags),
e AS (SELECT dt, unnest(string_split(tags, ',')) AS e FROM r),
v AS (
  SELECT dt, substr(e, 1, strpos(e, ':') - 1) AS tag FROM e
  WHERE strpos(e, ':') > 0 AND regexp_full_match(substr(e, strpos(e, ':') + 1), '[0-9]+')
    AND TRY_CAST(substr(e, strpos(e, ':') + 1) AS BIGINT) IS NOT NULL
)
SELECT d.dt, count(v.tag) AS entries, count(v.tag) FILTER (WHERE v.tag IN (SELECT tag FROM tag_list)) AS known,
       CASE WHEN count(v.tag) > 0 THEN count(v.tag) FILTER (WHERE v.tag IN (SELECT tag FROM tag_list)) / count(v.tag) END AS share,
       count(DISTINCT v.tag) FILTER (WHERE v.tag NOT IN (SELECT tag FROM tag_list)) AS unknown_tags,
       (SELECT count(DISTINCT tag) FROM tag_list) - count(DISTINCT v.tag) FILTER (WHERE v.tag IN (SELECT tag FROM tag_list)) AS unused_tags
FROM (SELECT DISTINCT dt FROM user_tags) d LEFT JOIN v ON v.dt = d.dt GROUP BY d.dt
