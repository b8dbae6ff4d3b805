-- needs: hash160
, f AS (SELECT address, arg_min(height, (height, tx_index, io_index)) AS height,
               arg_min(tx_index, (height, tx_index, io_index)) AS tx_index,
               arg_min(txid, (height, tx_index, io_index)) AS txid,
               arg_min(delta, (height, tx_index, io_index)) AS value
        FROM moves WHERE side = 1 GROUP BY address),
p AS (SELECT height, tx_index, min(address) AS funder FROM spends_a WHERE address IS NOT NULL GROUP BY ALL)
SELECT lower(hex(f.address)) AS address, lower(hex(f.txid)) AS txid, f.height, f.tx_index, f.value,
       lower(hex(p.funder)) AS funder
FROM f LEFT JOIN p USING (height, tx_index)
