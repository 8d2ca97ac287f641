-- Current labels after one merge: rule labels win over entry-stage labels.
WITH feat AS (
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

), feat_n AS (SELECT count(*) AS n FROM feat),
feat_t AS (
  SELECT (SELECT avg(r_scaled) FROM feat) AS mean_r,
         (SELECT log_f FROM (SELECT row_number() OVER (ORDER BY log_f) - 1 AS p, log_f FROM feat), feat_n WHERE p = (feat_n.n // 4) * 3) AS q3_f,
         (SELECT log_m FROM (SELECT row_number() OVER (ORDER BY log_m) - 1 AS p, log_m FROM feat), feat_n WHERE p = feat_n.n // 2) AS median_m
), feat_flags AS (
  SELECT uid, r_scaled, log_f, log_m,
         (CASE WHEN round(r_scaled, 2) >= mean_r THEN '1' ELSE '0' END) ||
         (CASE WHEN round(log_f, 2) >= round(q3_f, 2) THEN '1' ELSE '0' END) ||
         (CASE WHEN round(log_m, 2) >= round(median_m, 2) THEN '1' ELSE '0' END) AS k
  FROM feat, feat_t
), feat_labels AS (
  SELECT uid,
         CASE k WHEN '000' THEN 'growth_low_value' WHEN '001' THEN 'growth_high_value'
                WHEN '010' THEN 'peak_low_value' WHEN '011' THEN 'peak_high_value'
                WHEN '100' THEN 'lapsed_infrequent_small' WHEN '101' THEN 'lapsed_infrequent_large'
                WHEN '110' THEN 'lapsed_frequent_small' ELSE 'lapsed_frequent_large' END AS segment,
         CASE WHEN k LIKE '1%' THEN 'lapsed' WHEN k LIKE '01%' THEN 'peak' ELSE 'growth' END AS lifecycle,
         r_scaled + log_f + 5 * log_m AS score
  FROM feat_flags
), nu AS (
  SELECT DISTINCT uid FROM inquiries WHERE CASE WHEN regexp_full_match(substr(file_name, 1, 8), '[0-9]{8}') THEN try_strptime(substr(file_name, 1, 8), '%Y%m%d')::DATE END >= DATE '2026-01-25' AND uid IS NOT NULL
  EXCEPT
  SELECT uid FROM (
    SELECT CASE WHEN agent_consume > 0 THEN cost_uid ELSE cust_uid END AS uid FROM spend_report WHERE dt >= '20260125'
    UNION ALL SELECT cust_uid FROM fans_report WHERE dt >= '20260125') WHERE uid IS NOT NULL
)
SELECT uid, segment, lifecycle, score FROM feat_labels
UNION ALL
SELECT uid, 'entry', 'entry', 0.1::DOUBLE FROM nu WHERE uid NOT IN (SELECT uid FROM feat_labels)
