-- The same user's latest inquiry (UTC+8 wall time) at or before every order.
WITH asks AS (
  SELECT uid, epoch_us(ask_time) - 28800000000 AS at, min(source) AS source
  FROM inquiries WHERE uid IS NOT NULL AND ask_time IS NOT NULL GROUP BY ALL
), orders AS (SELECT DISTINCT order_id, uid, ts, ts * 1000000::BIGINT AS at FROM boost_orders)
SELECT order_id, o.uid, ts, a.source, (o.at - a.at) // 1000000 AS wait_seconds
FROM orders o ASOF LEFT JOIN asks a ON o.uid = a.uid AND o.at >= a.at
