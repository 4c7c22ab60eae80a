SELECT month, CASE WHEN month > 6 THEN month ELSE month + 12 END AS period, count(*) AS rows
FROM asset_snapshots GROUP BY month
