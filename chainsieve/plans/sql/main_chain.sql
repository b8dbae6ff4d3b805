SELECT lower(hex(b.block_hash)) AS block_hash, h.height, m.block_hash IS NOT NULL AS is_main, b.block_time
FROM blocks b LEFT JOIN heights h USING (block_hash) LEFT JOIN main_blocks m USING (block_hash)
