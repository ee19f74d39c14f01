-- One metric line with host and epoch milliseconds per valid probe.
WITH ps AS (SELECT DISTINCT probe_id, host, interface, ts, received_at, output FROM probes),
pls AS (
  SELECT *, list_filter(regexp_split_to_array(output, '\r\n|\r|\n'), lambda x: contains(x, 'Link detected')) AS m FROM ps),
s AS (
  SELECT probe_id, host, interface, ts, received_at,
         CAST(CASE WHEN len(m) = 1 THEN CASE WHEN regexp_matches(m[1], '(^|[ \t])yes[ \t]*$') THEN 1 ELSE 0 END END AS INTEGER) AS status
  FROM pls)
SELECT probe_id,
       'int-test,interface-name=' || interface || ',host=' || host || ' ' || CAST(status AS VARCHAR) || ' ' || CAST(epoch_ms(ts) AS VARCHAR) AS line
FROM s WHERE status IS NOT NULL
