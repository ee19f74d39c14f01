-- Down periods: runs of status 0 up to the next up sample.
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
  FROM v),
st AS (
  SELECT *, row_number() OVER (PARTITION BY host, interface ORDER BY ts, probe_id) AS n,
         sum(CASE WHEN prev IS NULL OR prev <> status THEN 1 ELSE 0 END)
           OVER (PARTITION BY host, interface ORDER BY ts, probe_id ROWS UNBOUNDED PRECEDING) AS run
  FROM q),
runs0 AS (
  SELECT host, interface, run, min(n) AS n0, min(ts) AS run_start, count(*) AS samples
  FROM st GROUP BY host, interface, run),
runs AS (
  SELECT r.host, r.interface, st.status, st.probe_id AS first_probe_id, r.run_start,
         lead(r.run_start) OVER (PARTITION BY r.host, r.interface ORDER BY r.run) AS run_end, r.samples
  FROM runs0 r JOIN st ON st.host = r.host AND st.interface = r.interface AND st.n = r.n0)
SELECT host, interface, first_probe_id AS down_probe_id, run_start AS down_start, run_end AS up_at, samples AS samples_down
FROM runs WHERE status = 0
