SELECT lower(hex(i.txid)) AS txid, i.vin, i.height, i.tx_index, lower(hex(i.prev_txid)) AS prev_txid, i.prev_vout,
       CASE WHEN EXISTS (SELECT 1 FROM txs t WHERE t.txid = i.prev_txid
                         AND (t.height < i.height OR (t.height = i.height AND t.tx_index < i.tx_index)))
            THEN 'missing_output' ELSE 'missing_tx' END AS reason
FROM ins i
WHERE NOT i.is_coinbase
  AND NOT EXISTS (SELECT 1 FROM spends s WHERE s.height = i.height AND s.tx_index = i.tx_index AND s.vin = i.vin)
