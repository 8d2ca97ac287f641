-- Cosine similarity of every advertiser and influencer profile.
WITH rows_w AS (SELECT DISTINCT uid, tags FROM user_tags WHERE dt = 'working'),
ent AS (
  SELECT uid, e, strpos(e, ':') AS c FROM (SELECT uid, unnest(string_split(tags, ',')) AS e FROM rows_w)
),
entries AS (
  SELECT uid, substr(e, 1, c - 1) AS tag, TRY_CAST(substr(e, c + 1) AS BIGINT) AS score
  FROM ent WHERE c > 0 AND regexp_full_match(substr(e, c + 1), '[0-9]+')
    AND TRY_CAST(substr(e, c + 1) AS BIGINT) IS NOT NULL
),
edges AS (SELECT DISTINCT fans_uid, atten_uid FROM follows WHERE dt = '20260131'),
prof AS (
  SELECT atten_uid AS account, tag, sum(score)::BIGINT AS score_sum, count(*)::BIGINT AS fans
  FROM edges JOIN entries ON edges.fans_uid = entries.uid GROUP BY atten_uid, tag
),
top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account ORDER BY fans DESC, tag) AS rank
                 FROM prof WHERE fans >= 50) WHERE rank <= 50
),
adv AS (SELECT DISTINCT uid FROM account_lists WHERE list_name = 'advertiser' AND uid IN (SELECT account FROM top)),
kol AS (SELECT DISTINCT uid FROM account_lists WHERE list_name = 'kol' AND uid IN (SELECT account FROM top)),
norms AS (SELECT account, sqrt(sum(fans::DOUBLE * fans)) AS norm FROM top GROUP BY account),
dots AS (
  SELECT a.account AS advertiser, i.account AS influencer, sum(a.fans::DOUBLE * i.fans) AS dot
  FROM top a JOIN top i ON a.tag = i.tag
  WHERE a.account IN (SELECT uid FROM adv) AND i.account IN (SELECT uid FROM kol)
  GROUP BY 1, 2
),
pairs AS (
  SELECT adv.uid AS advertiser, kol.uid AS influencer,
         coalesce(least(1.0, dot / (na.norm * ni.norm)), 0.0) AS similarity
  FROM adv CROSS JOIN kol
  LEFT JOIN dots ON dots.advertiser = adv.uid AND dots.influencer = kol.uid
  LEFT JOIN norms na ON na.account = adv.uid LEFT JOIN norms ni ON ni.account = kol.uid
)
SELECT advertiser, influencer, similarity FROM pairs
