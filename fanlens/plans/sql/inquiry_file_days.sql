-- Inquiry rows with file day, inquiry date and lateness.
SELECT uid, file_day, ask_date, file_day > ask_date AS late, source FROM (
  SELECT uid, CASE WHEN regexp_full_match(substr(file_name, 1, 8), '[0-9]{8}') THEN try_strptime(substr(file_name, 1, 8), '%Y%m%d')::DATE END AS file_day, ask_time::DATE AS ask_date, source FROM inquiries)
WHERE file_day IS NOT NULL
