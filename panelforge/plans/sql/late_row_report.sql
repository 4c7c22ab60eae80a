SELECT 'asset' AS feed, month, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at > (make_timestamp(CASE WHEN month > 6 THEN 2019 ELSE 2020 END, month, 1, 0, 0, 0) + INTERVAL 1 MONTH) + INTERVAL 10 DAY) AS late_rows,
       CAST(floor(max(epoch_us(loaded_at) - epoch_us((make_timestamp(CASE WHEN month > 6 THEN 2019 ELSE 2020 END, month, 1, 0, 0, 0) + INTERVAL 1 MONTH))) / 86400000000.0) AS BIGINT) AS max_delay_days
FROM asset_snapshots GROUP BY month
UNION ALL
SELECT 'deposit' AS feed, month, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at > (make_timestamp(CASE WHEN month > 6 THEN 2019 ELSE 2020 END, month, 1, 0, 0, 0) + INTERVAL 1 MONTH) + INTERVAL 10 DAY) AS late_rows,
       CAST(floor(max(epoch_us(loaded_at) - epoch_us((make_timestamp(CASE WHEN month > 6 THEN 2019 ELSE 2020 END, month, 1, 0, 0, 0) + INTERVAL 1 MONTH))) / 86400000000.0) AS BIGINT) AS max_delay_days
FROM deposit_snapshots GROUP BY month
UNION ALL
SELECT 'behaviour' AS feed, month, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at > (make_timestamp(CASE WHEN month > 6 THEN 2019 ELSE 2020 END, month, 1, 0, 0, 0) + INTERVAL 1 MONTH) + INTERVAL 10 DAY) AS late_rows,
       CAST(floor(max(epoch_us(loaded_at) - epoch_us((make_timestamp(CASE WHEN month > 6 THEN 2019 ELSE 2020 END, month, 1, 0, 0, 0) + INTERVAL 1 MONTH))) / 86400000000.0) AS BIGINT) AS max_delay_days
FROM behaviour_snapshots GROUP BY month
