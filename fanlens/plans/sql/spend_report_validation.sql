-- Per spend-report partition: validation counts.
WITH per AS (SELECT *, count(*) AS c FROM spend_report GROUP BY ALL),
d AS (SELECT *, CASE WHEN regexp_full_match(post_date, '[0-9]{8}') THEN try_strptime(post_date, '%Y%m%d')::DATE END AS day,
             CASE WHEN agent_consume > 0 THEN cost_uid ELSE cust_uid END AS payer FROM per)
SELECT dt, sum(c)::BIGINT AS rows,
       sum(CASE WHEN payer IS NULL THEN c ELSE 0 END)::BIGINT AS null_payer,
       sum(CASE WHEN consume IS NULL THEN c ELSE 0 END)::BIGINT AS null_amount,
       sum(CASE WHEN day IS NULL THEN c ELSE 0 END)::BIGINT AS bad_date,
       sum(CASE WHEN day IS NOT NULL AND day < try_strptime(dt, '%Y%m%d')::DATE THEN c ELSE 0 END)::BIGINT AS late,
       (sum(c) - count(*))::BIGINT AS repeated,
       sum(CASE WHEN consume - refund_consume < 0 THEN c ELSE 0 END)::BIGINT AS negative
FROM d GROUP BY dt
