SELECT cust_no, quarter, I2 AS age, CASE WHEN I2 > 0 AND I2 <= 17 THEN 1 WHEN I2 > 17 AND I2 <= 29 THEN 2 WHEN I2 > 29 AND I2 <= 39 THEN 3 WHEN I2 > 39 AND I2 <= 49 THEN 4 WHEN I2 > 49 AND I2 <= 59 THEN 5 WHEN I2 > 59 AND I2 <= 100 THEN 6 END AS age_band
FROM (SELECT DISTINCT * FROM customer_profiles)
