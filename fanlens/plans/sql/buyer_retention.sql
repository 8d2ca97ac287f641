-- Weekly cohorts of first-time buyers and those active in each later week, up to 2026-01-31 (UTC+8).
WITH o AS (
  SELECT DISTINCT uid, date_trunc('week', DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400) AS INTEGER))::DATE AS week
  FROM boost_orders WHERE uid IS NOT NULL AND ts < epoch(TIMESTAMP '2026-02-01') - 28800
), c AS (
  SELECT uid, min(week) AS cohort FROM o GROUP BY uid
), g AS (
  SELECT cohort, count(*) AS buyers, unnest(range(0, CAST(date_diff('day', cohort, DATE '2026-01-26') / 7 AS BIGINT) + 1)) AS n
  FROM c GROUP BY cohort
), a AS (
  SELECT cohort, date_diff('day', cohort, week) // 7 AS n, count(*) AS active FROM o JOIN c USING (uid) GROUP BY ALL
)
SELECT cohort, n::INTEGER AS week_number, buyers, coalesce(active, 0) AS active, coalesce(active, 0) / buyers AS rate
FROM g LEFT JOIN a USING (cohort, n)
