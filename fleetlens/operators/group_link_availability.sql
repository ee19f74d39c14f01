-- Daily availability over the hosts each process group runs on.
WITH ps AS (SELECT DISTINCT probe_id, host, interface, ts, received_at, output FROM probes),
pls AS (
  SELECT *, list_filter(regexp_split_to_array(output, '\r\n|\r|\n'), lambda x: contains(x, 'Link detected')) AS m FROM ps),
s AS (
  SELECT probe_id, host, interface, ts, received_at,
         CAST(CASE WHEN len(m) = 1 THEN CASE WHEN regexp_matches(m[1], '(^|[ \t])yes[ \t]*$') THEN 1 ELSE 0 END END AS INTEGER) AS status
  FROM pls),
gh AS (
  SELECT DISTINCT entityId, h AS host FROM (
    SELECT entityId, unnest(fromRelationships.runsOn) AS h FROM process_groups WHERE entityId IS NOT NULL)
  WHERE h IS NOT NULL AND h <> ''),
d AS (SELECT host, floor(epoch_us(ts) / 86400000000) AS dn, status FROM s WHERE status IS NOT NULL)
SELECT gh.entityId, to_timestamp(d.dn * 86400) AS window_start, count(DISTINCT d.host) AS hosts, count(*) AS samples,
       count(*) FILTER (WHERE d.status = 1) AS up, (count(*) FILTER (WHERE d.status = 1)) / count(*) AS availability
FROM gh JOIN d ON gh.host = d.host GROUP BY gh.entityId, d.dn
