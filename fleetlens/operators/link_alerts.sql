-- Down / recovered alerts on valid status changes, the state starting up.
WITH ps AS (SELECT DISTINCT probe_id, host, interface, ts, received_at, output FROM probes),
pls AS (
  SELECT *, list_filter(regexp_split_to_array(output, '\r\n|\r|\n'), lambda x: contains(x, 'Link detected')) AS m FROM ps),
s AS (
  SELECT probe_id, host, interface, ts, received_at,
         CAST(CASE WHEN len(m) = 1 THEN CASE WHEN regexp_matches(m[1], '(^|[ \t])yes[ \t]*$') THEN 1 ELSE 0 END END AS INTEGER) AS status
  FROM pls),
v AS (SELECT * FROM s WHERE status IS NOT NULL),
q AS (
  SELECT *, lag(status) OVER (PARTITION BY host, interface ORDER BY ts, probe_id) AS prev
  FROM v)
SELECT probe_id, host, interface, ts,
       CASE WHEN status = 0 THEN 'down' ELSE 'recovered' END AS alert
FROM q WHERE (status = 0 AND coalesce(prev, 1) = 1) OR (status = 1 AND coalesce(prev, 1) = 0)
