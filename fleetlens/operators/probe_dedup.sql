-- One row per probe id (copies are identical).
SELECT DISTINCT probe_id, host, interface, ts, received_at, output FROM probes
