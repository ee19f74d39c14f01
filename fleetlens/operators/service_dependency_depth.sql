-- Per service id: referenced groups, known groups, hosts behind the known groups, known hosts.
WITH sg AS (
  SELECT DISTINCT service_id, 'PROCESS_GROUP-' || regexp_extract(g, '[^-]*$') AS group_id FROM (
    SELECT entityId AS service_id, unnest(fromRelationships.runsOn) AS g FROM services WHERE entityId IS NOT NULL)
  WHERE g IS NOT NULL AND g <> ''),
gh AS (
  SELECT DISTINCT entityId AS group_id, h AS host_id FROM (
    SELECT entityId, unnest(fromRelationships.runsOn) AS h FROM process_groups WHERE entityId IS NOT NULL)
  WHERE h IS NOT NULL),
sh AS (SELECT DISTINCT sg.service_id, gh.host_id FROM sg JOIN gh ON sg.group_id = gh.group_id),
gids AS (SELECT DISTINCT entityId AS group_id FROM process_groups WHERE entityId IS NOT NULL),
hids AS (SELECT DISTINCT entityId AS host_id FROM hosts WHERE entityId IS NOT NULL),
ids AS (SELECT DISTINCT entityId AS service_id FROM services WHERE entityId IS NOT NULL)
SELECT ids.service_id,
       (SELECT count(*) FROM sg WHERE sg.service_id = ids.service_id) AS groups,
       (SELECT count(*) FROM sg JOIN gids USING (group_id) WHERE sg.service_id = ids.service_id) AS known_groups,
       (SELECT count(*) FROM sh WHERE sh.service_id = ids.service_id) AS hosts,
       (SELECT count(*) FROM sh JOIN hids USING (host_id) WHERE sh.service_id = ids.service_id) AS known_hosts
FROM ids
