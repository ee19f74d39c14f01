-- Memberships stated only by the process or only by the group.
WITH a AS (
  SELECT DISTINCT process_id, group_id FROM (
    SELECT entityId AS process_id, unnest(fromRelationships.isInstanceOf) AS group_id FROM processes WHERE entityId IS NOT NULL)
  WHERE group_id IS NOT NULL AND group_id <> ''),
b AS (
  SELECT DISTINCT process_id, group_id FROM (
    SELECT unnest(toRelationships.isInstanceOf) AS process_id, entityId AS group_id FROM process_groups WHERE entityId IS NOT NULL)
  WHERE process_id IS NOT NULL AND process_id <> '')
SELECT process_id, group_id, 'process_only' AS side FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT process_id, group_id, 'group_only' AS side FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
