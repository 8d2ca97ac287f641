-- Share of each segment's tagged users who hold a tag, and how far it is above that of all segments together.
WITH h AS (
  SELECT DISTINCT uid, segment, tag FROM ({{rule_segment_labels}}) JOIN ({{explode_user_tags}}) USING (uid)
), s AS (SELECT segment, count(DISTINCT uid) AS segment_users FROM h GROUP BY segment),
a AS (SELECT tag, count(*) / (SELECT count(DISTINCT uid) FROM h) AS overall FROM h GROUP BY tag)
SELECT segment, tag, count(*) AS users, segment_users, count(*) / segment_users AS share, count(*) / segment_users / overall AS lift
FROM h JOIN s USING (segment) JOIN a USING (tag) GROUP BY segment, tag, segment_users, overall
