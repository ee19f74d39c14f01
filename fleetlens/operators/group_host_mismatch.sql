-- Group hosts listed by the group versus derived from member processes.
WITH a AS (
  SELECT DISTINCT group_id, host_id FROM (
    SELECT entityId AS group_id, unnest(fromRelationships.runsOn) AS host_id FROM process_groups WHERE entityId IS NOT NULL)
  WHERE host_id IS NOT NULL AND host_id <> ''),
pg AS (
  SELECT _ord, unnest(fromRelationships.isInstanceOf) AS group_id FROM processes),
ph AS (
  SELECT _ord, unnest(fromRelationships.isProcessOf) AS host_id FROM processes),
b AS (
  SELECT DISTINCT pg.group_id, ph.host_id FROM pg JOIN ph ON pg._ord = ph._ord
  WHERE pg.group_id IS NOT NULL AND pg.group_id <> '' AND ph.host_id IS NOT NULL AND ph.host_id <> '')
SELECT group_id, host_id, 'listed_only' AS side FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT group_id, host_id, 'derived_only' AS side FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
