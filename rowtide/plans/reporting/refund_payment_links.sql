WITH entries AS (
    SELECT id, dbId, transactionId AS main_id, trim(piece, ' ') AS entry, count(*) AS mentions
    FROM (SELECT *, unnest(string_split(payment_ids, ',')) AS piece FROM wh_refund_requests)
    GROUP BY ALL
), numbered AS (
    SELECT *, CASE WHEN entry SIMILAR TO '[0-9]{1,18}' THEN entry::BIGINT END AS payment_id
    FROM entries WHERE entry <> ''
)
SELECT id, e.dbId, entry, mentions, payment_id,
    CASE WHEN payment_id IS NULL THEN 'unreadable'
         WHEN p.dbId IS NULL THEN 'missing'
         ELSE 'found'
    END AS link,
    p.amount AS payment_amount, coalesce(payment_id = main_id, false) AS is_main
FROM numbered e LEFT JOIN wh_transaction p ON p.dbId = e.dbId AND p.transactionID = payment_id
