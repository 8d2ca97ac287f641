-- Past non-follower purchases per user before 2026-01-08.
WITH hist AS (
  SELECT uid, file_name LIKE '%\_fans' ESCAPE '\' AS fans, file_name LIKE '%\_nonfans' ESCAPE '\' AS nonfans
  FROM boost_orders WHERE CASE WHEN regexp_full_match(substr(file_name, 1, 8), '[0-9]{8}') THEN try_strptime(substr(file_name, 1, 8), '%Y%m%d')::DATE END < DATE '2026-01-08'
),
pc AS (SELECT uid, count(*)::BIGINT AS purchases FROM hist WHERE nonfans GROUP BY uid)
SELECT uid, purchases FROM pc
