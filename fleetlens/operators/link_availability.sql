-- Per interface and UTC day: valid, up and failed probes and availability.
WITH ps AS (SELECT DISTINCT probe_id, host, interface, ts, received_at, output FROM probes),
pls AS (
  SELECT *, list_filter(regexp_split_to_array(output, '\r\n|\r|\n'), lambda x: contains(x, 'Link detected')) AS m FROM ps),
s AS (
  SELECT probe_id, host, interface, ts, received_at,
         CAST(CASE WHEN len(m) = 1 THEN CASE WHEN regexp_matches(m[1], '(^|[ \t])yes[ \t]*$') THEN 1 ELSE 0 END END AS INTEGER) AS status
  FROM pls)
SELECT host, interface, to_timestamp(floor(epoch_us(ts) / 86400000000) * 86400) AS window_start, count(status) AS samples,
       count(*) FILTER (WHERE status = 1) AS up, count(*) FILTER (WHERE status IS NULL) AS failed,
       CASE WHEN count(status) > 0 THEN (count(*) FILTER (WHERE status = 1)) / count(status) END AS availability
FROM s GROUP BY host, interface, window_start
