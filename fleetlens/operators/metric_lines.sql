-- Metric line per valid sample.
WITH p AS (SELECT DISTINCT probe_id, host, interface, ts, received_at, output FROM probes),
l AS (
  SELECT *, list_filter(regexp_split_to_array(output, '\r\n|\r|\n'), lambda x: contains(x, 'Link detected')) AS m FROM p),
s AS (
  SELECT probe_id, host, interface, ts, received_at,
         CAST(CASE WHEN len(m) = 1 THEN CASE WHEN regexp_matches(m[1], '(^|[ \t])yes[ \t]*$') THEN 1 ELSE 0 END END AS INTEGER) AS status
  FROM l)
SELECT probe_id, host, 'int-test,interface-name=' || interface || ' ' || CAST(status AS VARCHAR) AS line FROM s WHERE status IS NOT NULL
