-- Ids held by two or more rows of one table.
WITH ent AS (
  SELECT 'host' AS kind, entityId, displayName, _ord FROM hosts
  UNION ALL SELECT 'process' AS kind, entityId, displayName, _ord FROM processes
  UNION ALL SELECT 'process_group' AS kind, entityId, displayName, _ord FROM process_groups
  UNION ALL SELECT 'service' AS kind, entityId, displayName, _ord FROM services)
SELECT kind, entityId, count(*) AS rows, count(DISTINCT displayName) AS names, min(_ord) AS first_ord, max(_ord) AS last_ord
FROM ent WHERE entityId IS NOT NULL GROUP BY kind, entityId HAVING count(*) >= 2
