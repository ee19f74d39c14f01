-- Per host id: dependent processes, groups and services.
WITH hp AS (
  SELECT DISTINCT entityId AS pid, h AS host_id FROM (
    SELECT entityId, unnest(fromRelationships.isProcessOf) AS h FROM processes WHERE entityId IS NOT NULL)
  WHERE h IS NOT NULL),
hg AS (
  SELECT DISTINCT entityId AS gid, h AS host_id FROM (
    SELECT entityId, unnest(fromRelationships.runsOn) AS h FROM process_groups WHERE entityId IS NOT NULL)
  WHERE h IS NOT NULL),
sg AS (
  SELECT DISTINCT service_id, 'PROCESS_GROUP-' || regexp_extract(g, '[^-]*$') AS group_id FROM (
    SELECT entityId AS service_id, unnest(fromRelationships.runsOn) AS g FROM services WHERE entityId IS NOT NULL)
  WHERE g IS NOT NULL AND g <> ''),
hs AS (SELECT DISTINCT sg.service_id, hg.host_id FROM sg JOIN hg ON sg.group_id = hg.gid),
ids AS (SELECT DISTINCT entityId AS host_id FROM hosts)
SELECT ids.host_id,
       (SELECT count(*) FROM hp WHERE hp.host_id = ids.host_id) AS processes,
       (SELECT count(*) FROM hg WHERE hg.host_id = ids.host_id) AS groups,
       (SELECT count(*) FROM hs WHERE hs.host_id = ids.host_id) AS services
FROM ids
