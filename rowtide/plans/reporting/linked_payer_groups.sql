WITH RECURSIVE payments AS (
    SELECT mobileNo, cnic FROM wh_transaction WHERE mobileNo NOT IN ('', '00000000000')
), identities AS (
    SELECT DISTINCT * FROM payments WHERE cnic <> ''
), reach AS (
    SELECT DISTINCT mobileNo, mobileNo AS other FROM payments
    UNION
    SELECT r.mobileNo, b.mobileNo
    FROM reach r JOIN identities a ON a.mobileNo = r.other JOIN identities b USING (cnic)
), members AS (
    SELECT mobileNo, group_id, count(*) AS payment_count
    FROM payments
    JOIN (SELECT mobileNo, min(other) AS group_id FROM reach GROUP BY ALL) USING (mobileNo)
    GROUP BY ALL
)
SELECT mobileNo, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    (sum(payment_count) OVER (PARTITION BY group_id))::BIGINT AS group_payments
FROM members
