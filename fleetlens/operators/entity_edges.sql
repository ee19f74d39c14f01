-- Distinct relationship edges with the number of list items giving each.
WITH e0 AS (
  SELECT 'process' AS src_kind, entityId AS src_id, 'isProcessOf' AS relation, unnest(fromRelationships.isProcessOf) AS dst_id FROM processes WHERE entityId IS NOT NULL
  UNION ALL SELECT 'process', entityId, 'isInstanceOf', unnest(fromRelationships.isInstanceOf) FROM processes WHERE entityId IS NOT NULL
  UNION ALL SELECT 'process_group', entityId, 'runsOn', unnest(fromRelationships.runsOn) FROM process_groups WHERE entityId IS NOT NULL
  UNION ALL SELECT 'process_group', entityId, 'hasInstance', unnest(toRelationships.isInstanceOf) FROM process_groups WHERE entityId IS NOT NULL
  UNION ALL SELECT 'service', src_id, 'runsOn', CASE WHEN g IS NULL OR g = '' THEN NULL ELSE 'PROCESS_GROUP-' || regexp_extract(g, '[^-]*$') END
    FROM (SELECT entityId AS src_id, unnest(fromRelationships.runsOn) AS g FROM services WHERE entityId IS NOT NULL)),
edges AS (
  SELECT src_kind, src_id, relation, dst_id, count(*) AS occurrences
  FROM e0 WHERE dst_id IS NOT NULL AND dst_id <> '' GROUP BY ALL)
SELECT * FROM edges
