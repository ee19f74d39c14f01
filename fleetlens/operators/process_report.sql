-- Processes matched to hosts on the whole flattened host-id text.
WITH p AS (
  SELECT entityId, displayName, softwareTechnologies,
         coalesce(array_to_string(list_filter(fromRelationships.isProcessOf, lambda x: x IS NOT NULL), ', '), '') AS fromRelationships_isProcessOf,
         coalesce(array_to_string(list_filter(fromRelationships.isInstanceOf, lambda x: x IS NOT NULL), ', '), '') AS fromRelationships_isInstanceOf,
         tags, _ord
  FROM processes),
h AS (
  SELECT entityId AS hid,
         coalesce(array_to_string(list_filter(ipAddresses, lambda x: x IS NOT NULL), ', '), '') AS ip
  FROM hosts)
SELECT p.entityId, p.displayName, p.softwareTechnologies, p.fromRelationships_isProcessOf,
       p.fromRelationships_isInstanceOf, p.tags, coalesce(h.ip, '') AS ipAddress, p._ord
FROM p LEFT JOIN h ON p.fromRelationships_isProcessOf = h.hid
