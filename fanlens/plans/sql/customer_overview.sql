-- Every customer of the order log, the inquiries or the label table, with what each feed knows about them.
WITH l AS (SELECT * FROM ({{current_user_labels}})),
o AS (
  SELECT uid, count(*) AS orders, sum(exposures) AS exposures, max(DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400) AS INTEGER)) AS last_order
  FROM (SELECT DISTINCT uid, order_id, exposures, ts FROM boost_orders) GROUP BY uid
), i AS (
  SELECT uid, count(DISTINCT d) AS inquiry_days, max(d) AS last_inquiry
  FROM (SELECT uid, CASE WHEN regexp_full_match(substr(file_name, 1, 8), '[0-9]{8}') THEN try_strptime(substr(file_name, 1, 8), '%Y%m%d')::DATE END AS d
        FROM inquiries) GROUP BY uid
), f AS (SELECT * FROM ({{account_follower_counts}})),
r AS (SELECT * FROM ({{tag_rating_encoding}})),
v AS (SELECT * FROM ({{tag_vocabulary}})),
t AS (SELECT uid, tag FROM r JOIN v USING (tag_id) QUALIFY row_number() OVER (PARTITION BY uid ORDER BY rating DESC, tag_id) = 1),
u AS (SELECT uid FROM l UNION SELECT uid FROM o UNION SELECT uid FROM i)
SELECT u.uid, segment, lifecycle, coalesce(orders, 0)::BIGINT AS orders, coalesce(exposures, 0)::BIGINT AS exposures, last_order,
       coalesce(inquiry_days, 0)::BIGINT AS inquiry_days, last_inquiry, coalesce(followers, 0)::BIGINT AS followers, tag AS top_tag
FROM u LEFT JOIN l USING (uid) LEFT JOIN o USING (uid) LEFT JOIN i USING (uid) LEFT JOIN f ON f.account = u.uid LEFT JOIN t ON t.uid = u.uid
WHERE u.uid IS NOT NULL
