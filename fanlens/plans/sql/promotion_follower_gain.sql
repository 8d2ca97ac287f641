-- Followers gained and lost in January 2026 beside the exposures to non-followers bought in that month (UTC+8).
WITH a AS (SELECT DISTINCT atten_uid, fans_uid FROM follows WHERE dt = '20251231'),
b AS (SELECT DISTINCT atten_uid, fans_uid FROM follows WHERE dt = '20260131'),
p AS (
  SELECT coalesce(a.atten_uid, b.atten_uid) AS account, a.fans_uid IS NOT NULL AS was, b.fans_uid IS NOT NULL AS now
  FROM a FULL JOIN b ON a.atten_uid = b.atten_uid AND a.fans_uid = b.fans_uid
), e AS (
  SELECT uid, sum(exposures) AS exposures FROM (
    SELECT DISTINCT order_id, uid, exposures, ts FROM boost_orders WHERE suffix(file_name, '_nonfans')
      AND ts + 28800 >= epoch(TIMESTAMP '2026-01-01') AND ts + 28800 < epoch(TIMESTAMP '2026-02-01')) GROUP BY uid
), c AS (
  SELECT account, count(*) FILTER (was) AS followers_before, count(*) FILTER (now) AS followers_after,
         count(*) FILTER (now AND NOT was) AS gained, count(*) FILTER (was AND NOT now) AS lost FROM p GROUP BY account
)
SELECT c.*, coalesce(exposures, 0)::BIGINT AS exposures FROM c LEFT JOIN e ON uid = account
