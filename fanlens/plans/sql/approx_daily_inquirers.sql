-- Exact distinct inquirers and rows per file day (the estimate must lie near these).
SELECT day, count(DISTINCT uid)::BIGINT AS inquirers, count(*)::BIGINT AS rows FROM (
  SELECT uid, CASE WHEN regexp_full_match(substr(file_name, 1, 8), '[0-9]{8}') THEN try_strptime(substr(file_name, 1, 8), '%Y%m%d')::DATE END AS day FROM inquiries) WHERE day IS NOT NULL GROUP BY day
