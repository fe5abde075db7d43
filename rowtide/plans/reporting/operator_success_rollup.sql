SELECT ['day', 'operator', NULL, 'total'][grouping(operatorID, day) + 1] AS level, operatorID, day,
    count(*) AS payment_count, count(*) FILTER (status = 2) AS paid_count,
    count(*) FILTER (status = 3) AS failed_count, count(DISTINCT merchantID) AS merchant_count,
    paid_count / nullif(paid_count + failed_count, 0) AS success_rate
FROM (SELECT *, createdDate::DATE AS day FROM wh_transaction)
GROUP BY ROLLUP (operatorID, day)
