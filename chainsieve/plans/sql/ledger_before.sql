SELECT lower(hex(txid)) AS txid, height, tx_index, block_time, version, lock_time, size
FROM txs WHERE height < (SELECT height FROM tip) // 2
