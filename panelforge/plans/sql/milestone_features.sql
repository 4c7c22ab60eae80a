WITH ev AS (
  SELECT DISTINCT * FROM life_events WHERE quarter = 'Q4' AND cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4'))
SELECT cust_no, E15, E17, CASE WHEN E1 >= TIMESTAMP '2015-03-28' AND E1 <= TIMESTAMP '2020-01-01' THEN CAST(floor((epoch_us(TIMESTAMP '2020-01-01') - epoch_us(E1)) / 86400000000.0) AS BIGINT) END AS E1_diff, CASE WHEN E2 >= TIMESTAMP '2015-03-28' AND E2 <= TIMESTAMP '2020-01-01' THEN CAST(floor((epoch_us(TIMESTAMP '2020-01-01') - epoch_us(E2)) / 86400000000.0) AS BIGINT) END AS E2_diff, CASE WHEN E4 >= TIMESTAMP '2015-03-28' AND E4 <= TIMESTAMP '2020-01-01' THEN CAST(floor((epoch_us(TIMESTAMP '2020-01-01') - epoch_us(E4)) / 86400000000.0) AS BIGINT) END AS E4_diff, CASE WHEN E5 >= TIMESTAMP '2015-03-28' AND E5 <= TIMESTAMP '2020-01-01' THEN CAST(floor((epoch_us(TIMESTAMP '2020-01-01') - epoch_us(E5)) / 86400000000.0) AS BIGINT) END AS E5_diff, CASE WHEN E6 >= TIMESTAMP '2015-03-28' AND E6 <= TIMESTAMP '2020-01-01' THEN CAST(floor((epoch_us(TIMESTAMP '2020-01-01') - epoch_us(E6)) / 86400000000.0) AS BIGINT) END AS E6_diff, CASE WHEN E10 >= TIMESTAMP '2015-03-28' AND E10 <= TIMESTAMP '2020-01-01' THEN CAST(floor((epoch_us(TIMESTAMP '2020-01-01') - epoch_us(E10)) / 86400000000.0) AS BIGINT) END AS E10_diff, CASE WHEN E14 >= TIMESTAMP '2015-03-28' AND E14 <= TIMESTAMP '2020-01-01' THEN CAST(floor((epoch_us(TIMESTAMP '2020-01-01') - epoch_us(E14)) / 86400000000.0) AS BIGINT) END AS E14_diff, CASE WHEN E16 >= TIMESTAMP '2015-03-28' AND E16 <= TIMESTAMP '2020-01-01' THEN CAST(floor((epoch_us(TIMESTAMP '2020-01-01') - epoch_us(E16)) / 86400000000.0) AS BIGINT) END AS E16_diff, CASE WHEN E18 >= TIMESTAMP '2015-03-28' AND E18 <= TIMESTAMP '2020-01-01' THEN CAST(floor((epoch_us(TIMESTAMP '2020-01-01') - epoch_us(E18)) / 86400000000.0) AS BIGINT) END AS E18_diff
FROM ev
