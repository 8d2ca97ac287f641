-- Totals per key of the key-count export.
WITH p AS (SELECT string_split(line, ',') AS f FROM export_lines WHERE export_name = 'leaderboard' AND NOT contains(line, '"'))
SELECT f[1] AS key, sum(TRY_CAST(f[2] AS BIGINT))::BIGINT AS total FROM p
WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
GROUP BY f[1] ORDER BY total DESC, key
