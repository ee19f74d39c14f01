-- Each probed interface's first speed (earliest probe by ts, probe_id) tested against 10.
WITH p AS (SELECT DISTINCT probe_id, host, interface, ts, output FROM probes),
f AS (
  SELECT host, interface, output FROM (
    SELECT *, row_number() OVER (PARTITION BY host, interface ORDER BY ts, probe_id) AS rn FROM p)
  WHERE rn = 1),
fl AS (
  SELECT host, interface,
         list_filter(regexp_split_to_array(output, '\r\n|\r|\n'), lambda x: contains(x, 'Speed:'))[1] AS line
  FROM f),
ft AS (SELECT host, interface, regexp_replace(split_part(line, ':', 2), '[^0-9+]', '', 'g') AS speed_text FROM fl),
fs AS (
  SELECT host, interface, speed_text,
         CASE WHEN regexp_full_match(speed_text, '\+?[0-9]+') THEN TRY_CAST(ltrim(speed_text, '+') AS BIGINT) END AS speed
  FROM ft)
SELECT host, interface, speed_text, speed, coalesce(speed >= 10, false) AS selected FROM fs
