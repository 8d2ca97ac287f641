-- Entry-stage users: inquirers since 20260125 without an order since then.
WITH nu AS (
  SELECT DISTINCT uid FROM inquiries WHERE CASE WHEN regexp_full_match(substr(file_name, 1, 8), '[0-9]{8}') THEN try_strptime(substr(file_name, 1, 8), '%Y%m%d')::DATE END >= DATE '2026-01-25' AND uid IS NOT NULL
  EXCEPT
  SELECT uid FROM (
    SELECT CASE WHEN agent_consume > 0 THEN cost_uid ELSE cust_uid END AS uid FROM spend_report WHERE dt >= '20260125'
    UNION ALL SELECT cust_uid FROM fans_report WHERE dt >= '20260125') WHERE uid IS NOT NULL
)
SELECT uid, 'entry' AS segment, 'entry' AS lifecycle, 0.1::DOUBLE AS score FROM nu
