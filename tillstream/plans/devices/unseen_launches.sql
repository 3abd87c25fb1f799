SELECT DISTINCT msg_offset, floor(epoch_us(arrived_at) / 10000000)::BIGINT * 10000 AS batch_start, log_date, mid, ts
FROM usable_launches
QUALIFY batch_start = min(batch_start) OVER (PARTITION BY log_date, mid)
