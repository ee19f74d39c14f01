-- Interfaces without a valid sample in the last six hours of the data.
WITH ps AS (SELECT DISTINCT probe_id, host, interface, ts, received_at, output FROM probes),
pls AS (
  SELECT *, list_filter(regexp_split_to_array(output, '\r\n|\r|\n'), lambda x: contains(x, 'Link detected')) AS m FROM ps),
s AS (
  SELECT probe_id, host, interface, ts, received_at,
         CAST(CASE WHEN len(m) = 1 THEN CASE WHEN regexp_matches(m[1], '(^|[ \t])yes[ \t]*$') THEN 1 ELSE 0 END END AS INTEGER) AS status
  FROM pls),
e AS (SELECT max(ts) AS e FROM s),
k AS (SELECT host, interface, max(ts) FILTER (WHERE status IS NOT NULL) AS last_valid_ts FROM s GROUP BY host, interface)
SELECT host, interface, last_valid_ts FROM k, e
WHERE last_valid_ts IS NULL OR epoch_us(last_valid_ts) < epoch_us(e.e) - 21600000000
