-- Capture request times floored to the 100 ms grid.
SELECT DISTINCT capture_id, requested_at,
       make_timestamp(epoch_us(requested_at) - ((epoch_us(requested_at) % 100000) + 100000) % 100000) AS event_time
FROM quote_captures
