WITH ev AS (SELECT DISTINCT *, CASE quarter WHEN 'Q3' THEN TIMESTAMP '2019-10-01' WHEN 'Q4' THEN TIMESTAMP '2020-01-01' WHEN 'Q1' THEN TIMESTAMP '2020-04-01' END AS end_day FROM life_events)
SELECT cust_no, quarter, CASE WHEN E1 >= TIMESTAMP '2015-03-28' AND E1 <= end_day THEN CAST(floor((epoch_us(end_day) - epoch_us(E1)) / 86400000000.0) AS BIGINT) END AS E1_diff, CASE WHEN E2 >= TIMESTAMP '2015-03-28' AND E2 <= end_day THEN CAST(floor((epoch_us(end_day) - epoch_us(E2)) / 86400000000.0) AS BIGINT) END AS E2_diff, CASE WHEN E4 >= TIMESTAMP '2015-03-28' AND E4 <= end_day THEN CAST(floor((epoch_us(end_day) - epoch_us(E4)) / 86400000000.0) AS BIGINT) END AS E4_diff, CASE WHEN E5 >= TIMESTAMP '2015-03-28' AND E5 <= end_day THEN CAST(floor((epoch_us(end_day) - epoch_us(E5)) / 86400000000.0) AS BIGINT) END AS E5_diff, CASE WHEN E6 >= TIMESTAMP '2015-03-28' AND E6 <= end_day THEN CAST(floor((epoch_us(end_day) - epoch_us(E6)) / 86400000000.0) AS BIGINT) END AS E6_diff, CASE WHEN E10 >= TIMESTAMP '2015-03-28' AND E10 <= end_day THEN CAST(floor((epoch_us(end_day) - epoch_us(E10)) / 86400000000.0) AS BIGINT) END AS E10_diff, CASE WHEN E14 >= TIMESTAMP '2015-03-28' AND E14 <= end_day THEN CAST(floor((epoch_us(end_day) - epoch_us(E14)) / 86400000000.0) AS BIGINT) END AS E14_diff, CASE WHEN E16 >= TIMESTAMP '2015-03-28' AND E16 <= end_day THEN CAST(floor((epoch_us(end_day) - epoch_us(E16)) / 86400000000.0) AS BIGINT) END AS E16_diff, CASE WHEN E18 >= TIMESTAMP '2015-03-28' AND E18 <= end_day THEN CAST(floor((epoch_us(end_day) - epoch_us(E18)) / 86400000000.0) AS BIGINT) END AS E18_diff
FROM ev
