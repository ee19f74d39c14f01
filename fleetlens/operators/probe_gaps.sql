-- Consecutive probes of an interface more than a day apart.
WITH p AS (SELECT DISTINCT probe_id, host, interface, ts FROM probes),
w AS (SELECT *, lag(ts) OVER (PARTITION BY host, interface ORDER BY ts, probe_id) AS prev FROM p)
SELECT host, interface, prev AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev)) / 1000000.0 AS gap_seconds
FROM w WHERE epoch_us(ts) - epoch_us(prev) > 86400000000
