-- Share of rows held by the largest key of each big table, and by its ten largest keys.
WITH k AS (
  SELECT 'boost_orders.uid' AS source, uid AS k FROM boost_orders
  UNION ALL SELECT 'spend_report.payer', CASE WHEN agent_consume > 0 THEN cost_uid ELSE cust_uid END FROM spend_report
  UNION ALL SELECT 'follows.atten_uid', atten_uid FROM follows
  UNION ALL SELECT 'inquiries.uid', uid FROM inquiries
),
c AS (SELECT source, k, count(*) AS n FROM k GROUP BY ALL),
t AS (SELECT source, sum(n) AS total, count(k) AS keys FROM c GROUP BY source),
r AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY n DESC, k) AS rk FROM c WHERE k IS NOT NULL)
SELECT t.source, t.total::BIGINT AS rows, t.keys::BIGINT AS keys,
       max(CASE WHEN rk = 1 THEN r.k END)::BIGINT AS top_key, max(CASE WHEN rk = 1 THEN r.n END)::BIGINT AS top_rows,
       max(CASE WHEN rk = 1 THEN r.n END)::DOUBLE / t.total AS top_share,
       sum(CASE WHEN rk <= 10 THEN r.n END)::DOUBLE / t.total AS top_n_share
FROM t JOIN r USING (source) GROUP BY t.source, t.total, t.keys
