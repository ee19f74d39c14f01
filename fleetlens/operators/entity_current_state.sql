-- Newest row per (kind, id) and the number of rows merged into it.
WITH ent AS (
  SELECT 'host' AS kind, entityId, displayName, _ord FROM hosts
  UNION ALL SELECT 'process' AS kind, entityId, displayName, _ord FROM processes
  UNION ALL SELECT 'process_group' AS kind, entityId, displayName, _ord FROM process_groups
  UNION ALL SELECT 'service' AS kind, entityId, displayName, _ord FROM services),
r AS (SELECT *, row_number() OVER (PARTITION BY kind, entityId ORDER BY _ord DESC) AS rn,
             count(*) OVER (PARTITION BY kind, entityId) AS versions FROM ent WHERE entityId IS NOT NULL)
SELECT kind, entityId, displayName, _ord, versions FROM r WHERE rn = 1
