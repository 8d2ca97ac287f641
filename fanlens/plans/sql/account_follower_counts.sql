-- Distinct followers and edge rows per followed account.
SELECT atten_uid AS account, count(DISTINCT fans_uid)::BIGINT AS followers, count(*)::BIGINT AS edges
FROM follows WHERE dt = '20260131' GROUP BY atten_uid
