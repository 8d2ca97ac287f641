-- Every influencer and advertiser pair of the two lists.
SELECT k.uid AS influencer, a.uid AS advertiser
FROM (SELECT DISTINCT uid FROM account_lists WHERE list_name = 'kol' AND dt = '20260131') k
CROSS JOIN (SELECT DISTINCT uid FROM account_lists WHERE list_name = 'advertiser' AND dt = '20260131') a
