WITH steps AS (
    SELECT * FROM chargeback_changes
    QUALIFY row_number() OVER (PARTITION BY chargebackId, dbId, seq ORDER BY sub DESC) = 1
), turns AS (
    SELECT * FROM steps
    WINDOW log AS (PARTITION BY chargebackId, dbId ORDER BY seq)
    QUALIFY sub = 0 OR lag(sub) OVER log IS DISTINCT FROM 1
        OR status IS DISTINCT FROM lag(status) OVER log
        OR amount IS DISTINCT FROM lag(amount) OVER log
)
SELECT chargebackId, dbId, seq AS from_seq, lead(seq) OVER log AS to_seq, status, amount,
    committed_at AS valid_from, lead(committed_at) OVER log AS valid_to
FROM turns
WINDOW log AS (PARTITION BY chargebackId, dbId ORDER BY seq)
QUALIFY sub = 1
