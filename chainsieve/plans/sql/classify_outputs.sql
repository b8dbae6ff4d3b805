-- needs: hash160
SELECT lower(hex(txid)) AS txid, vout, height, tx_index, value, script_type,
       CASE script_type WHEN 0 THEN 'pubkey_hash' WHEN 1 THEN 'pubkey' WHEN 2 THEN 'compressed_pubkey'
         WHEN 3 THEN 'script_hash' WHEN -2 THEN 'lost' ELSE 'unknown' END AS type_label,
       lower(hex(address)) AS address
FROM outs_a
