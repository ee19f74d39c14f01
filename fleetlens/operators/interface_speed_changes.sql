-- Per interface: first and last speed, distinct speeds, probes with a speed.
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
  SELECT *, row_number() OVER (PARTITION BY host, interface ORDER BY ts, probe_id) AS r1,
         row_number() OVER (PARTITION BY host, interface ORDER BY ts DESC, probe_id DESC) AS r2
  FROM sp WHERE speed IS NOT NULL)
SELECT host, interface, max(speed) FILTER (WHERE r1 = 1) AS first_speed, max(speed) FILTER (WHERE r2 = 1) AS last_speed,
       count(DISTINCT speed) AS speeds, count(*) AS samples
FROM w GROUP BY host, interface
