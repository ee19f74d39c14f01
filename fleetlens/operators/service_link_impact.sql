-- Services reaching a host whose interface is down now.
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
  WHERE rn = 1),
gh AS (
  SELECT DISTINCT entityId, h AS host FROM (
    SELECT entityId, unnest(fromRelationships.runsOn) AS h FROM process_groups WHERE entityId IS NOT NULL)
  WHERE h IS NOT NULL AND h <> ''),
sg AS (
  SELECT DISTINCT service_id, 'PROCESS_GROUP-' || regexp_extract(g, '[^-]*$') AS group_id FROM (
    SELECT entityId AS service_id, unnest(fromRelationships.runsOn) AS g FROM services WHERE entityId IS NOT NULL)
  WHERE g IS NOT NULL AND g <> '')
SELECT DISTINCT sg.service_id, gh.host AS host_id, cur.interface, cur.ts AS last_ts
FROM sg JOIN gh ON sg.group_id = gh.entityId JOIN cur ON cur.host = gh.host
WHERE cur.status = 0
