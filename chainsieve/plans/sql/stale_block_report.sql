SELECT lower(hex(b.block_hash)) AS block_hash, h.height, b.block_time,
       (SELECT count(DISTINCT t.txid) FROM ledger_txs t WHERE t.block_hash = b.block_hash) AS n_tx,
       (SELECT count(DISTINCT t.txid) FROM ledger_txs t WHERE t.block_hash = b.block_hash
          AND NOT EXISTS (SELECT 1 FROM txs m WHERE m.txid = t.txid)) AS n_orphaned,
       lower(hex(mb.block_hash)) AS main_hash
FROM blocks b JOIN heights h USING (block_hash)
LEFT JOIN main_blocks m ON m.block_hash = b.block_hash
LEFT JOIN main_blocks mb ON mb.height = h.height
WHERE m.block_hash IS NULL
