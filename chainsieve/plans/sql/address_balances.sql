-- needs: hash160
SELECT lower(hex(address)) AS address, sum(delta)::BIGINT AS balance, count(*) FILTER (WHERE delta > 0) AS n_in,
       count(*) FILTER (WHERE delta <= 0) AS n_out,
       arg_max(block_time, (height, tx_index, side, io_index)) FILTER (WHERE delta > 0) AS last_in_time,
       arg_max(block_time, (height, tx_index, side, io_index)) FILTER (WHERE delta <= 0) AS last_out_time
FROM moves GROUP BY address
