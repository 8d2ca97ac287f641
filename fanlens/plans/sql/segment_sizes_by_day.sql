-- Users per segment on every labelling day, from the report rows before it.
WITH days AS (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-02-01', INTERVAL 1 DAY))::DATE AS day),
o AS (
  SELECT CASE WHEN agent_consume > 0 THEN cost_uid ELSE cust_uid END AS uid, consume - refund_consume AS amount, dt,
         CASE WHEN regexp_full_match(post_date, '[0-9]{8}') THEN try_strptime(post_date, '%Y%m%d')::DATE END AS d
  FROM spend_report WHERE dt >= '20251101'
  UNION ALL
  SELECT cust_uid, consume, dt,
         CASE WHEN regexp_full_match(replace(post_date, '-', ''), '[0-9]{8}')
              THEN try_strptime(replace(post_date, '-', ''), '%Y%m%d')::DATE END
  FROM fans_report WHERE dt >= '20251101'
), g AS (
  SELECT day, uid, date_diff('day', max(d), day) AS r, log2(count(*)) AS f, sum(amount) AS money
  FROM days JOIN o ON dt < strftime(day, '%Y%m%d')
  WHERE uid IS NOT NULL AND amount IS NOT NULL AND d IS NOT NULL GROUP BY day, uid HAVING sum(amount) >= 1
), s AS (
  SELECT day, f, log10(money) AS m,
         CASE WHEN max(r) OVER w = min(r) OVER w THEN 0 ELSE 5.0::DOUBLE * (r - min(r) OVER w) / (max(r) OVER w - min(r) OVER w) END AS r
  FROM g WINDOW w AS (PARTITION BY day)
), p AS (
  SELECT *, count(*) OVER (PARTITION BY day) AS n, avg(r) OVER (PARTITION BY day) AS mean_r,
         row_number() OVER (PARTITION BY day ORDER BY f) - 1 AS pf, row_number() OVER (PARTITION BY day ORDER BY m) - 1 AS pm
  FROM s
), t AS (SELECT day, max(f) FILTER (pf = (n // 4) * 3) AS q3_f, max(m) FILTER (pm = n // 2) AS median_m FROM p GROUP BY day),
k AS (SELECT day, round(r, 2) >= mean_r AS r, round(f, 2) >= round(q3_f, 2) AS f, round(m, 2) >= round(median_m, 2) AS m FROM p JOIN t USING (day)),
names (segment, lifecycle, r, f, m) AS (VALUES
  ('growth_low_value', 'growth', false, false, false), ('growth_high_value', 'growth', false, false, true),
  ('peak_low_value', 'peak', false, true, false), ('peak_high_value', 'peak', false, true, true),
  ('lapsed_infrequent_small', 'lapsed', true, false, false), ('lapsed_infrequent_large', 'lapsed', true, false, true),
  ('lapsed_frequent_small', 'lapsed', true, true, false), ('lapsed_frequent_large', 'lapsed', true, true, true)),
c AS (SELECT day, segment, lifecycle, count(k.r) AS users FROM days CROSS JOIN names LEFT JOIN k USING (day, r, f, m) GROUP BY ALL)
SELECT *, (sum(users) OVER (PARTITION BY day, lifecycle))::BIGINT AS lifecycle_users FROM c
