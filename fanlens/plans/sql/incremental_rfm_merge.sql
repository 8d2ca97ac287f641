-- Per-payer order state after merging every report partition since 20251101.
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
)
SELECT uid, max(d) AS last_order_date, count(*)::BIGINT AS f, sum(amount)::DOUBLE AS m
FROM o WHERE uid IS NOT NULL AND amount IS NOT NULL AND d IS NOT NULL
GROUP BY uid
