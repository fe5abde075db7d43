-- Only the replayed lines were read under the newer declaration, so only they have a reasonCode.
-- uses: wider_chargebacks, line_faults
SELECT * EXCLUDE (line_id, sub, seq)
    REPLACE (if(line_id IN (SELECT line_id FROM line_faults), reasonCode, NULL) AS reasonCode)
FROM (FROM wider_chargebacks UNION ALL BY NAME FROM wh_chargeback)
QUALIFY row_number() OVER (
    PARTITION BY chargebackId, dbId ORDER BY seq DESC NULLS LAST, sub DESC, line_id DESC) = 1
