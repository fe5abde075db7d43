WITH RECURSIVE moves AS (
    SELECT DISTINCT dbId, seq, o.transactionID AS old_key, n.transactionID AS new_key
    FROM transaction_changes o JOIN transaction_changes n USING (dbId, seq)
    WHERE o.sub = 0 AND n.sub = 1 AND o.transactionID <> n.transactionID
), successors AS (
    SELECT a.dbId, a.seq, min(b.seq) AS next_seq, arg_min(b.new_key, b.seq) AS next_key
    FROM moves a JOIN moves b ON b.dbId = a.dbId AND b.old_key = a.new_key AND b.seq > a.seq
    GROUP BY ALL
), paths AS (
    SELECT *, new_key AS final_key, seq AS final_seq, 1::BIGINT AS hops FROM moves
    UNION ALL
    SELECT p.dbId, p.seq, old_key, new_key, next_key, next_seq, hops + 1
    FROM paths p JOIN successors s ON s.dbId = p.dbId AND s.seq = p.final_seq
)
SELECT * FROM paths QUALIFY hops = max(hops) OVER (PARTITION BY dbId, seq)
