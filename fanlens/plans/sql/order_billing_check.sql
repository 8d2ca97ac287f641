-- Follower-promotion orders and the spend booked for them, side by side per customer and day.
WITH o AS (
  SELECT uid, DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400) AS INTEGER) AS day, exposures / 1000 * 21 AS amount
  FROM (SELECT DISTINCT order_id, uid, exposures, ts FROM boost_orders WHERE file_name LIKE '%\_fans' ESCAPE '\')
), b AS (
  SELECT cust_uid AS uid, consume AS amount, CASE WHEN regexp_full_match(replace(post_date, '-', ''), '[0-9]{8}')
         THEN try_strptime(replace(post_date, '-', ''), '%Y%m%d')::DATE END AS day FROM fans_report
), os AS (SELECT uid, day, count(*) AS orders, sum(amount) AS ordered FROM o WHERE uid + amount IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
bs AS (SELECT uid, day, count(*) AS bookings, sum(amount) AS booked FROM b WHERE uid + amount IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT uid, day, coalesce(orders, 0) AS orders, ordered, coalesce(bookings, 0) AS bookings, booked FROM os FULL JOIN bs USING (uid, day)
