-- Per interface and hour of ts (epoch-aligned): valid samples and status changes,
-- a change counted in the hour of the sample that differs from the previous valid one.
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
SELECT host, interface, time_bucket(INTERVAL 1 HOUR, ts) AS window_start,
       count(*) AS samples,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> status) AS changes
FROM q GROUP BY host, interface, time_bucket(INTERVAL 1 HOUR, ts)
