-- Cosine between users who never bought and the summed tag ratings of the best customers.
WITH r AS (SELECT * FROM ({{tag_rating_encoding}})),
best AS (SELECT uid FROM ({{rule_segment_labels}}) WHERE segment = 'peak_high_value'),
p AS (SELECT tag_id, sum(rating) AS w FROM r WHERE uid IN (SELECT uid FROM best) GROUP BY tag_id),
buyers AS (
  SELECT uid FROM boost_orders UNION SELECT cust_uid FROM spend_report
  UNION SELECT cost_uid FROM spend_report UNION SELECT cust_uid FROM fans_report
),
u AS (SELECT uid, sqrt(sum(rating * rating)) AS norm, sum(rating * coalesce(w, 0)) AS dot FROM r LEFT JOIN p USING (tag_id) GROUP BY uid)
SELECT uid, least(1.0, dot / nullif(norm * (SELECT sqrt(sum(w * w)) FROM p), 0)) AS similarity
FROM u WHERE NOT EXISTS (SELECT 1 FROM buyers b WHERE b.uid = u.uid)
