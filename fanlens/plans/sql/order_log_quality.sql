-- Per daily order file: lines, repeated, missing exposures, late and re-sent rows.
WITH resent AS (SELECT order_id FROM boost_orders GROUP BY order_id HAVING count(DISTINCT ts) > 1),
per AS (
  SELECT file_name, order_id, uid, exposures, ts, count(*) AS c FROM boost_orders GROUP BY ALL
)
SELECT file_name, sum(c)::BIGINT AS lines, (sum(c) - count(*))::BIGINT AS repeated,
       sum(CASE WHEN exposures IS NULL THEN c ELSE 0 END)::BIGINT AS null_exposures,
       sum(CASE WHEN DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400) AS INTEGER) < CASE WHEN regexp_full_match(substr(file_name, 1, 8), '[0-9]{8}') THEN try_strptime(substr(file_name, 1, 8), '%Y%m%d')::DATE END THEN c ELSE 0 END)::BIGINT AS late,
       sum(CASE WHEN order_id IN (SELECT order_id FROM resent) THEN c ELSE 0 END)::BIGINT AS resent
FROM per GROUP BY file_name
