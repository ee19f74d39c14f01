-- Per kind: rows, null, distinct and repeated ids, rows without main list.
WITH ent AS (
  SELECT 'host' AS kind, entityId, ipAddresses AS m FROM hosts
  UNION ALL SELECT 'process', entityId, fromRelationships.isProcessOf FROM processes
  UNION ALL SELECT 'process_group', entityId, fromRelationships.runsOn FROM process_groups
  UNION ALL SELECT 'service', entityId, fromRelationships.runsOn FROM services),
ids AS (SELECT kind, entityId, count(*) AS c FROM ent WHERE entityId IS NOT NULL GROUP BY kind, entityId)
SELECT k.kind, count(*) AS rows, count(*) FILTER (WHERE entityId IS NULL) AS null_ids,
       (SELECT count(*) FROM ids WHERE ids.kind = k.kind) AS distinct_ids,
       (SELECT count(*) FROM ids WHERE ids.kind = k.kind AND ids.c >= 2) AS repeated_ids,
       count(*) FILTER (WHERE m IS NULL OR len(m) = 0) AS missing_links
FROM ent k GROUP BY k.kind
