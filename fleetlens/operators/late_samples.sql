-- Probes received more than 10 minutes after they were taken.
WITH p AS (SELECT DISTINCT probe_id, host, interface, ts, received_at FROM probes)
SELECT probe_id, host, interface, ts, received_at, (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS delay_seconds
FROM p WHERE epoch_us(received_at) - epoch_us(ts) > 600000000
