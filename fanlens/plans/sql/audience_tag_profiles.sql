-- Follower score sum and entry count per followed account and tag.
WITH rows_w AS (SELECT DISTINCT uid, tags FROM user_tags WHERE dt = 'working'),
ent AS (
  SELECT uid, e, strpos(e, ':') AS c FROM (SELECT uid, unnest(string_split(tags, ',')) AS e FROM rows_w)
),
entries AS (
  SELECT uid, substr(e, 1, c - 1) AS tag, TRY_CAST(substr(e, c + 1) AS BIGINT) AS score
  FROM ent WHERE c > 0 AND regexp_full_match(substr(e, c + 1), '[0-9]+')
    AND TRY_CAST(substr(e, c + 1) AS BIGINT) IS NOT NULL
),
edges AS (SELECT DISTINCT fans_uid, atten_uid FROM follows WHERE dt = '20260131')
SELECT atten_uid AS account, tag, sum(score)::BIGINT AS score_sum, count(*)::BIGINT AS fans
FROM edges JOIN entries ON edges.fans_uid = entries.uid GROUP BY atten_uid, tag
