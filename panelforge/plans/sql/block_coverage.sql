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
  FROM behaviour_at_newest a JOIN behaviour_single s ON a.cust_no = s.cust_no AND a.month = s.month),
assets_m AS (SELECT max(period) AS M FROM assets WHERE month IN (7, 8, 9, 10, 11, 12) AND cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4')),
assets_at AS (SELECT DISTINCT x.cust_no FROM assets x CROSS JOIN assets_m m
  WHERE x.month IN (7, 8, 9, 10, 11, 12) AND x.cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4') AND x.period = m.M),
deposits_m AS (SELECT max(period) AS M FROM deposits WHERE month IN (7, 8, 9, 10, 11, 12) AND cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4')),
deposits_at AS (SELECT DISTINCT x.cust_no FROM deposits x CROSS JOIN deposits_m m
  WHERE x.month IN (7, 8, 9, 10, 11, 12) AND x.cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4') AND x.period = m.M),
behaviour_m AS (SELECT max(period) AS M FROM behaviour WHERE month IN (7, 8, 9, 10, 11, 12) AND cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4')),
behaviour_at AS (SELECT DISTINCT x.cust_no FROM behaviour x CROSS JOIN behaviour_m m
  WHERE x.month IN (7, 8, 9, 10, 11, 12) AND x.cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4') AND x.period = m.M),
base AS (SELECT DISTINCT cust_no FROM life_events WHERE quarter = 'Q4' AND cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4')),
prof AS (SELECT DISTINCT cust_no FROM customer_profiles WHERE quarter = 'Q4' AND cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4')),
prev AS (SELECT DISTINCT cust_no FROM quarter_labels WHERE quarter = 'Q3' AND label IS NOT NULL),
lab AS (SELECT DISTINCT cust_no FROM quarter_labels WHERE quarter = 'Q4' AND label IS NOT NULL)
SELECT b.cust_no,
       b.cust_no IN (SELECT cust_no FROM behaviour_at) AS has_behaviour,
       b.cust_no IN (SELECT cust_no FROM deposits_at) AS has_deposit,
       b.cust_no IN (SELECT cust_no FROM assets_at) AS has_asset,
       b.cust_no IN (SELECT cust_no FROM prof) AS has_profile,
       b.cust_no IN (SELECT cust_no FROM prev) AS has_prev_label,
       b.cust_no IN (SELECT cust_no FROM lab) AS has_label
FROM base b
