-- Probes reporting a lower speed than the interface's previous probe with a speed.
WITH pq AS (SELECT DISTINCT probe_id, host, interface, ts, output FROM probes),
pql AS (
  SELECT probe_id, host, interface, ts,
         list_filter(regexp_split_to_array(output, '\r\n|\r|\n'), lambda x: contains(x, 'Speed:'))[1] AS line
  FROM pq),
pqt AS (SELECT probe_id, host, interface, ts, regexp_replace(split_part(line, ':', 2), '[^0-9+]', '', 'g') AS speed_text FROM pql),
sp AS (
  SELECT probe_id, host, interface, ts,
         CASE WHEN regexp_full_match(speed_text, '\+?[0-9]+') THEN TRY_CAST(ltrim(speed_text, '+') AS BIGINT) END AS speed
  FROM pqt),
w AS (
  SELECT *, lag(speed) OVER (PARTITION BY host, interface ORDER BY ts, probe_id) AS prev
  FROM sp WHERE speed IS NOT NULL)
SELECT probe_id, host, interface, ts, prev AS from_speed, speed AS to_speed FROM w WHERE speed < prev
