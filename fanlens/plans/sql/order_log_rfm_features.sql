-- RFM features from the order log, repeated lines once, 21 per thousand exposures.
WITH lines AS (
  SELECT DISTINCT order_id, uid, exposures, ts FROM boost_orders WHERE exposures IS NOT NULL
), o AS (
  SELECT uid, exposures / 1000.0 * 21 AS amount,
         DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400) AS INTEGER) AS d FROM lines
), g AS (
  SELECT uid, date_diff('day', max(d), DATE '2026-02-01') AS r, count(*) AS f, sum(amount) AS m
  FROM o GROUP BY uid
), k AS (SELECT * FROM g WHERE m >= 1 AND uid IS NOT NULL)
SELECT uid, r::INTEGER AS r, f::BIGINT AS f, m::DOUBLE AS m, log2(f) AS log_f, log10(m) AS log_m,
       CASE WHEN max(r) OVER () = min(r) OVER () THEN 0.0
            ELSE 5.0::DOUBLE * (r - min(r) OVER ()) / (max(r) OVER () - min(r) OVER ()) END AS r_scaled
FROM k
