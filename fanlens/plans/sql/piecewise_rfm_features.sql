-- Follower-promotion RFM with two-piece scaling of frequency and money.
WITH o AS (
  SELECT uid, exposures::DOUBLE AS amount,
         DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400) AS INTEGER) AS d
  FROM boost_orders WHERE file_name LIKE '%\_fans' ESCAPE '\' AND exposures IS NOT NULL
), g AS (
  SELECT uid, date_diff('day', max(d), DATE '2026-02-01') AS r, count(*)::BIGINT AS f, sum(amount) AS m
  FROM o GROUP BY uid
), b AS (
  SELECT *, min(r) OVER () AS r0, max(r) OVER () AS r1, min(f) OVER () AS f0, max(f) OVER () AS f1,
         min(m) OVER () AS m0, max(m) OVER () AS m1 FROM g
)
SELECT uid, r::INTEGER AS r, f, m,
       CASE WHEN r1 = r0 THEN 0.0 ELSE 5.0::DOUBLE * (r - r0) / (r1 - r0) END AS r_scaled,
       CASE WHEN f <= 10 THEN (CASE WHEN 10 = f0 THEN 0.0 ELSE 5.0::DOUBLE * (f - f0) / (10 - f0) END)
            ELSE 4 + (CASE WHEN f1 = 10 THEN 0.0 ELSE (f - 10) / (f1 - 10) END) END AS f_scaled,
       CASE WHEN m <= 1761363432.594561 THEN (CASE WHEN 1761363432.594561 = m0 THEN 0.0 ELSE 5.0::DOUBLE * (m - m0) / (1761363432.594561 - m0) END)
            ELSE 4 + (CASE WHEN m1 = 1761363432.594561 THEN 0.0 ELSE (m - 1761363432.594561) / (m1 - 1761363432.594561) END) END AS m_scaled
FROM b
