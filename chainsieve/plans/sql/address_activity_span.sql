-- needs: hash160
SELECT lower(hex(address)) AS address,
       arg_min(height, (height, tx_index, side, io_index)) AS first_height,
       arg_max(height, (height, tx_index, side, io_index)) AS last_height,
       arg_min(block_time, (height, tx_index, side, io_index)) AS first_time,
       arg_max(block_time, (height, tx_index, side, io_index)) AS last_time,
       count(DISTINCT (height, tx_index)) AS n_txs,
       coalesce(sum(delta) FILTER (WHERE delta > 0), 0)::BIGINT AS received,
       coalesce(-sum(delta) FILTER (WHERE delta < 0), 0)::BIGINT AS spent
FROM moves GROUP BY address
