SELECT lower(hex(b.block_hash)) AS block_hash, lower(hex(b.prev_hash)) AS prev_hash, h.height
FROM blocks b LEFT JOIN heights h USING (block_hash)
