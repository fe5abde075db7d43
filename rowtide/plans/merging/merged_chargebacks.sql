-- Each chargeback's latest change row, or else its warehouse row.
SELECT * EXCLUDE (row_kind) FROM (FROM wh_chargeback UNION ALL BY NAME FROM chargeback_changes)
QUALIFY row_number() OVER (
    PARTITION BY chargebackId, dbId ORDER BY seq DESC NULLS LAST, sub DESC) = 1
