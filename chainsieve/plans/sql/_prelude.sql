-- Canonical main-chain ledger as common table expressions over the stored tables.
blocks AS (
  SELECT block_hash, any_value(prev_hash) AS prev_hash, any_value(block_time) AS block_time,
         any_value(bits) AS bits, min(file) AS first_file
  FROM block_headers GROUP BY block_hash
),
heights(block_hash, height) AS (
  SELECT block_hash, 0::BIGINT FROM blocks WHERE prev_hash = unhex(repeat('00', 32))
  UNION ALL
  SELECT b.block_hash, h.height + 1 FROM blocks b JOIN heights h ON b.prev_hash = h.block_hash
),
tip AS (SELECT block_hash, height FROM heights ORDER BY height DESC, block_hash LIMIT 1),
mainc(block_hash, height) AS (
  SELECT block_hash, height FROM tip
  UNION ALL
  SELECT b.prev_hash, m.height - 1 FROM mainc m JOIN blocks b ON b.block_hash = m.block_hash
  WHERE m.height > 0
),
main_blocks AS (SELECT m.block_hash, m.height, b.block_time, b.bits, b.prev_hash
                FROM mainc m JOIN blocks b USING (block_hash)),
txs AS (SELECT DISTINCT t.txid, t.block_hash, t.tx_index, t.version, t.lock_time, t.size, m.height, m.block_time
        FROM ledger_txs t JOIN main_blocks m USING (block_hash)),
ins AS (SELECT DISTINCT i.txid, i.block_hash, i.tx_index, i.vin, i.prev_txid, i.prev_vout, i.script, i.sequence,
               m.height, m.block_time, i.prev_txid = unhex(repeat('00', 32)) AS is_coinbase
        FROM tx_inputs i JOIN main_blocks m USING (block_hash)),
outs0 AS (SELECT DISTINCT o.txid, o.block_hash, o.tx_index, o.vout, o.value, o.script, m.height, m.block_time,
                 hex(o.script) AS hx, octet_length(o.script) AS n
          FROM tx_outputs o JOIN main_blocks m USING (block_hash)),
outs AS (SELECT *, CASE
           WHEN n = 25 AND hx LIKE '76A914%88AC' THEN 0
           WHEN n = 67 AND hx LIKE '41%AC' THEN 1
           WHEN n = 35 AND hx LIKE '21%AC' THEN 2
           WHEN n = 23 AND hx LIKE 'A914%87' THEN 3
           WHEN hx LIKE '736372697074%' THEN -2
           ELSE -1 END AS script_type
         FROM outs0),
spends AS (
  SELECT i.txid, i.vin, i.height, i.tx_index, i.block_time, i.prev_txid, i.prev_vout,
         arg_max(o.height, (o.height, o.tx_index)) AS prev_height,
         arg_max(o.tx_index, (o.height, o.tx_index)) AS prev_tx_index,
         arg_max(o.block_time, (o.height, o.tx_index)) AS prev_block_time,
         arg_max(o.value, (o.height, o.tx_index)) AS value,
         arg_max(o.script_type, (o.height, o.tx_index)) AS script_type
  FROM ins i JOIN outs o ON o.txid = i.prev_txid AND o.vout = i.prev_vout
   AND (o.height < i.height OR (o.height = i.height AND o.tx_index < i.tx_index))
  WHERE NOT i.is_coinbase
  GROUP BY i.txid, i.vin, i.height, i.tx_index, i.block_time, i.prev_txid, i.prev_vout
),
coinbase_pos AS (SELECT DISTINCT height, tx_index FROM ins WHERE is_coinbase)
