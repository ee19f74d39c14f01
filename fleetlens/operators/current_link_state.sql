-- Latest valid status per interface.
WITH ps AS (SELECT DISTINCT probe_id, host, interface, ts, received_at, output FROM probes),
pls AS (
  SELECT *, list_filter(regexp_split_to_array(output, '\r\n|\r|\n'), lambda x: contains(x, 'Link detected')) AS m FROM ps),
s AS (
  SELECT probe_id, host, interface, ts, received_at,
         CAST(CASE WHEN len(m) = 1 THEN CASE WHEN regexp_matches(m[1], '(^|[ \t])yes[ \t]*$') THEN 1 ELSE 0 END END AS INTEGER) AS status
  FROM pls),
cur AS (
  SELECT host, interface, status, ts, probe_id FROM (
    SELECT *, row_number() OVER (PARTITION BY host, interface ORDER BY ts DESC, probe_id DESC) AS rn
    FROM s WHERE status IS NOT NULL)
  WHERE rn = 1)
SELECT host, interface, status, ts, probe_id FROM cur
