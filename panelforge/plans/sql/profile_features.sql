WITH pr AS (
  SELECT DISTINCT * FROM customer_profiles WHERE quarter = 'Q4' AND cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4'))
SELECT cust_no, CASE I1 WHEN '男性' THEN 1 WHEN '女性' THEN 0 END AS I1, CASE WHEN I2 > 0 AND I2 <= 17 THEN 1 WHEN I2 > 17 AND I2 <= 29 THEN 2 WHEN I2 > 29 AND I2 <= 39 THEN 3 WHEN I2 > 39 AND I2 <= 49 THEN 4 WHEN I2 > 49 AND I2 <= 59 THEN 5 WHEN I2 > 59 AND I2 <= 100 THEN 6 END AS I2, CASE I3 WHEN '普通客户' THEN 0 WHEN '黄金' THEN 1 WHEN '白金' THEN 2 WHEN '钻石' THEN 3 END AS I3, I6, I16, I18, I20 FROM pr
