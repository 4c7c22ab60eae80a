WITH assets_raw AS (SELECT DISTINCT * FROM asset_snapshots WHERE cust_no IS NOT NULL),
assets_newest AS (SELECT cust_no, month, max(loaded_at) AS loaded_at FROM assets_raw GROUP BY cust_no, month),
assets_at_newest AS (
  SELECT r.* FROM assets_raw r
  JOIN assets_newest n ON r.cust_no = n.cust_no AND r.month = n.month AND r.loaded_at = n.loaded_at),
assets_single AS (SELECT cust_no, month FROM assets_at_newest GROUP BY cust_no, month HAVING count(*) = 1),
assets AS (
  SELECT a.*, CASE WHEN a.month > 6 THEN a.month ELSE a.month + 12 END AS period
  FROM assets_at_newest a JOIN assets_single s ON a.cust_no = s.cust_no AND a.month = s.month),
deposits_raw AS (SELECT DISTINCT * FROM deposit_snapshots WHERE cust_no IS NOT NULL),
deposits_newest AS (SELECT cust_no, month, max(loaded_at) AS loaded_at FROM deposits_raw GROUP BY cust_no, month),
deposits_at_newest AS (
  SELECT r.* FROM deposits_raw r
  JOIN deposits_newest n ON r.cust_no = n.cust_no AND r.month = n.month AND r.loaded_at = n.loaded_at),
deposits_single AS (SELECT cust_no, month FROM deposits_at_newest GROUP BY cust_no, month HAVING count(*) = 1),
deposits AS (
  SELECT a.*, CASE WHEN a.month > 6 THEN a.month ELSE a.month + 12 END AS period
  FROM deposits_at_newest a JOIN deposits_single s ON a.cust_no = s.cust_no AND a.month = s.month),
behaviour_raw AS (SELECT DISTINCT * FROM behaviour_snapshots WHERE cust_no IS NOT NULL),
behaviour_newest AS (SELECT cust_no, month, max(loaded_at) AS loaded_at FROM behaviour_raw GROUP BY cust_no, month),
behaviour_at_newest AS (
  SELECT r.* FROM behaviour_raw r
  JOIN behaviour_newest n ON r.cust_no = n.cust_no AND r.month = n.month AND r.loaded_at = n.loaded_at),
behaviour_single AS (SELECT cust_no, month FROM behaviour_at_newest GROUP BY cust_no, month HAVING count(*) = 1),
behaviour AS (
  SELECT a.*, CASE WHEN a.month > 6 THEN a.month ELSE a.month + 12 END AS period
  FROM behaviour_at_newest a JOIN behaviour_single s ON a.cust_no = s.cust_no AND a.month = s.month)
SELECT 'Q3' AS quarter, (SELECT count(*) FROM (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q3')) AS roster,
  (SELECT count(*) FROM (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q3') r WHERE r.cust_no IN (SELECT cust_no FROM life_events WHERE quarter = 'Q3')) AS with_events,
  (SELECT count(*) FROM (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q3') r WHERE r.cust_no IN (SELECT cust_no FROM customer_profiles WHERE quarter = 'Q3')) AS with_profile,
  (SELECT count(*) FROM (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q3') r WHERE r.cust_no IN (SELECT cust_no FROM quarter_labels WHERE quarter = 'Q3' AND label IS NOT NULL)) AS with_label,
  (SELECT count(*) FROM (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q3') r WHERE r.cust_no IN (SELECT cust_no FROM assets WHERE month IN (7, 8, 9))) AS with_assets,
  (SELECT count(*) FROM (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q3') r WHERE r.cust_no IN (SELECT cust_no FROM deposits WHERE month IN (7, 8, 9))) AS with_deposits,
  (SELECT count(*) FROM (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q3') r WHERE r.cust_no IN (SELECT cust_no FROM behaviour WHERE month IN (7, 8, 9))) AS with_behaviour,
  (SELECT count(DISTINCT cust_no) FROM life_events WHERE quarter = 'Q3' AND cust_no NOT IN (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q3')) AS off_roster_events
UNION ALL
SELECT 'Q4' AS quarter, (SELECT count(*) FROM (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q4')) AS roster,
  (SELECT count(*) FROM (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q4') r WHERE r.cust_no IN (SELECT cust_no FROM life_events WHERE quarter = 'Q4')) AS with_events,
  (SELECT count(*) FROM (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q4') r WHERE r.cust_no IN (SELECT cust_no FROM customer_profiles WHERE quarter = 'Q4')) AS with_profile,
  (SELECT count(*) FROM (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q4') r WHERE r.cust_no IN (SELECT cust_no FROM quarter_labels WHERE quarter = 'Q4' AND label IS NOT NULL)) AS with_label,
  (SELECT count(*) FROM (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q4') r WHERE r.cust_no IN (SELECT cust_no FROM assets WHERE month IN (10, 11, 12))) AS with_assets,
  (SELECT count(*) FROM (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q4') r WHERE r.cust_no IN (SELECT cust_no FROM deposits WHERE month IN (10, 11, 12))) AS with_deposits,
  (SELECT count(*) FROM (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q4') r WHERE r.cust_no IN (SELECT cust_no FROM behaviour WHERE month IN (10, 11, 12))) AS with_behaviour,
  (SELECT count(DISTINCT cust_no) FROM life_events WHERE quarter = 'Q4' AND cust_no NOT IN (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q4')) AS off_roster_events
UNION ALL
SELECT 'Q1' AS quarter, (SELECT count(*) FROM (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q1')) AS roster,
  (SELECT count(*) FROM (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q1') r WHERE r.cust_no IN (SELECT cust_no FROM life_events WHERE quarter = 'Q1')) AS with_events,
  (SELECT count(*) FROM (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q1') r WHERE r.cust_no IN (SELECT cust_no FROM customer_profiles WHERE quarter = 'Q1')) AS with_profile,
  (SELECT count(*) FROM (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q1') r WHERE r.cust_no IN (SELECT cust_no FROM quarter_labels WHERE quarter = 'Q1' AND label IS NOT NULL)) AS with_label,
  (SELECT count(*) FROM (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q1') r WHERE r.cust_no IN (SELECT cust_no FROM assets WHERE month IN (1, 2, 3))) AS with_assets,
  (SELECT count(*) FROM (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q1') r WHERE r.cust_no IN (SELECT cust_no FROM deposits WHERE month IN (1, 2, 3))) AS with_deposits,
  (SELECT count(*) FROM (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q1') r WHERE r.cust_no IN (SELECT cust_no FROM behaviour WHERE month IN (1, 2, 3))) AS with_behaviour,
  (SELECT count(DISTINCT cust_no) FROM life_events WHERE quarter = 'Q1' AND cust_no NOT IN (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q1')) AS off_roster_events
