-- Monthly RFM feature table: both spend reports since 20251101, as of 2026-02-01.
WITH o AS (
  SELECT CASE WHEN agent_consume > 0 THEN cost_uid ELSE cust_uid END AS uid,
         consume - refund_consume AS amount,
         CASE WHEN regexp_full_match(post_date, '[0-9]{8}') THEN try_strptime(post_date, '%Y%m%d')::DATE END AS d
  FROM spend_report WHERE dt >= '20251101'
  UNION ALL
  SELECT cust_uid, consume,
         CASE WHEN regexp_full_match(replace(post_date, '-', ''), '[0-9]{8}')
              THEN try_strptime(replace(post_date, '-', ''), '%Y%m%d')::DATE END
  FROM fans_report WHERE dt >= '20251101'
), g AS (
  SELECT uid, date_diff('day', max(d), DATE '2026-02-01') AS r, count(*) AS f, sum(amount) AS m
  FROM o WHERE uid IS NOT NULL AND amount IS NOT NULL AND d IS NOT NULL
  GROUP BY uid
), k AS (SELECT * FROM g WHERE m >= 1)
SELECT uid, r::INTEGER AS r, f::BIGINT AS f, m::DOUBLE AS m, log2(f) AS log_f, log10(m) AS log_m,
       CASE WHEN max(r) OVER () = min(r) OVER () THEN 0.0
            ELSE 5.0::DOUBLE * (r - min(r) OVER ()) / (max(r) OVER () - min(r) OVER ()) END AS r_scaled
FROM k
