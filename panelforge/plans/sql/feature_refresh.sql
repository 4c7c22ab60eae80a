-- Customers whose resolved months differ between the deliveries up to 2020-04-11 and all deliveries.
WITH people AS (
    SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q1'
    INTERSECT SELECT cust_no FROM life_events WHERE quarter = 'Q1'),
rows AS (
    SELECT 'asset' AS feed, cust_no, month, loaded_at, [X1, X2, X3, X4, X5, X6, X7, X8]::VARCHAR AS v, X1 + X2 + X3 + X4 + X5 + X6 + X8 AS total FROM asset_snapshots
    UNION SELECT 'deposit', cust_no, month, loaded_at, [C1, C2]::VARCHAR, NULL FROM deposit_snapshots
    UNION SELECT 'behaviour', cust_no, month, loaded_at, [B1::VARCHAR, B2::VARCHAR, B3::VARCHAR, B4::VARCHAR, B5::VARCHAR, B6::VARCHAR, B7::VARCHAR]::VARCHAR, NULL FROM behaviour_snapshots),
ours AS (SELECT * FROM rows WHERE month IN (10, 11, 12, 1, 2, 3) AND cust_no IN (SELECT cust_no FROM people)),
states AS (
    SELECT 'old' AS state, * FROM ours WHERE loaded_at <= TIMESTAMP '2020-04-11'
    UNION ALL SELECT 'new', * FROM ours),
newest AS (SELECT state, feed, cust_no, month, max(loaded_at) AS loaded_at FROM states GROUP BY ALL),
resolved AS (
    SELECT state, feed, cust_no, month, any_value(v) AS v, any_value(total) AS total
    FROM states JOIN newest USING (state, feed, cust_no, month, loaded_at)
    GROUP BY ALL HAVING count(*) = 1),
old AS (SELECT * FROM resolved WHERE state = 'old'), new AS (SELECT * FROM resolved WHERE state = 'new'),
changed AS (
    SELECT feed, cust_no FROM old FULL JOIN new USING (feed, cust_no, month)
    WHERE old.v IS DISTINCT FROM new.v)
SELECT cust_no, count(*) FILTER (feed = 'asset') AS asset_months, count(*) FILTER (feed = 'deposit') AS deposit_months,
       count(*) FILTER (feed = 'behaviour') AS behaviour_months,
       (SELECT o.total FROM old o WHERE o.feed = 'asset' AND o.month = 3 AND o.cust_no = changed.cust_no) AS total_assets_before,
       (SELECT n.total FROM new n WHERE n.feed = 'asset' AND n.month = 3 AND n.cust_no = changed.cust_no) AS total_assets_after
FROM changed GROUP BY cust_no
