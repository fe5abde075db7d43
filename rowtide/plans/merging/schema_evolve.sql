-- uses: wider_chargebacks
SELECT * EXCLUDE (line_id, sub, seq)
FROM (FROM wider_chargebacks UNION ALL BY NAME FROM wh_chargeback)
QUALIFY row_number() OVER (
    PARTITION BY chargebackId, dbId ORDER BY seq DESC NULLS LAST, sub DESC, line_id DESC) = 1
