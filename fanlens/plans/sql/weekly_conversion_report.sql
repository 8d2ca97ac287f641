-- Conversion per window day and purchase-history cohort.
WITH hist AS (
  SELECT uid, file_name LIKE '%\_fans' ESCAPE '\' AS fans, file_name LIKE '%\_nonfans' ESCAPE '\' AS nonfans
  FROM boost_orders WHERE CASE WHEN regexp_full_match(substr(file_name, 1, 8), '[0-9]{8}') THEN try_strptime(substr(file_name, 1, 8), '%Y%m%d')::DATE END < DATE '2026-01-08'
),
pc AS (SELECT uid, count(*)::BIGINT AS purchases FROM hist WHERE nonfans GROUP BY uid),
pros AS (SELECT DISTINCT uid FROM inquiries EXCEPT SELECT uid FROM hist WHERE fans),
members AS (SELECT uid, 0 AS cohort FROM pros UNION ALL SELECT uid, least(purchases, 6)::INTEGER FROM pc),
grid AS (SELECT (DATE '2026-01-08' + d::INTEGER)::DATE AS day, c AS cohort FROM range(7) t(d), range(7) s(c)),
asked AS (
  SELECT day, cohort, count(DISTINCT i.uid) AS inquirers
  FROM (SELECT uid, CASE WHEN regexp_full_match(substr(file_name, 1, 8), '[0-9]{8}') THEN try_strptime(substr(file_name, 1, 8), '%Y%m%d')::DATE END AS day FROM inquiries) i JOIN members USING (uid)
  WHERE day BETWEEN DATE '2026-01-08' AND DATE '2026-01-14' GROUP BY day, cohort
),
bought AS (
  SELECT day, cohort, count(DISTINCT o.uid) AS buyers
  FROM (SELECT uid, CASE WHEN regexp_full_match(substr(file_name, 1, 8), '[0-9]{8}') THEN try_strptime(substr(file_name, 1, 8), '%Y%m%d')::DATE END AS day, file_name LIKE '%\_fans' ESCAPE '\' AS fans,
               file_name LIKE '%\_nonfans' ESCAPE '\' AS nonfans FROM boost_orders) o JOIN members USING (uid)
  WHERE day BETWEEN DATE '2026-01-08' AND DATE '2026-01-14'
    AND ((cohort = 0 AND fans) OR (cohort > 0 AND nonfans))
  GROUP BY day, cohort
)
SELECT g.day, g.cohort::INTEGER AS cohort, coalesce(buyers, 0)::BIGINT AS buyers,
       coalesce(inquirers, 0)::BIGINT AS inquirers,
       CASE WHEN coalesce(inquirers, 0) > 0
            THEN ((coalesce(buyers, 0) * 2000 + inquirers) // (2 * inquirers)) / 1000.0 END::DOUBLE AS rate
FROM grid g LEFT JOIN bought b USING (day, cohort) LEFT JOIN asked a USING (day, cohort)
