-- Past buyers, inquirers and prospects.
WITH hist AS (
  SELECT uid, file_name LIKE '%\_fans' ESCAPE '\' AS fans, file_name LIKE '%\_nonfans' ESCAPE '\' AS nonfans
  FROM boost_orders WHERE CASE WHEN regexp_full_match(substr(file_name, 1, 8), '[0-9]{8}') THEN try_strptime(substr(file_name, 1, 8), '%Y%m%d')::DATE END < DATE '2026-01-08'
),
pros AS (SELECT DISTINCT uid FROM inquiries EXCEPT SELECT uid FROM hist WHERE fans)
SELECT (SELECT count(DISTINCT uid) FROM hist WHERE fans)::BIGINT AS buyers,
       (SELECT count(DISTINCT uid) FROM inquiries)::BIGINT AS inquirers,
       (SELECT count(*) FROM pros)::BIGINT AS prospects
