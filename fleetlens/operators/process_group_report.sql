-- One row per group id: slots and addresses merged in (row, slot, host row) order,
-- first non-null attributes, the first row's member list.
WITH g AS (SELECT * FROM process_groups WHERE entityId IS NOT NULL),
sl AS (
  SELECT entityId, _ord,
         string_split(coalesce(array_to_string(list_filter(fromRelationships.runsOn, lambda x: x IS NOT NULL), ', '), ''), ', ') AS slots
  FROM g),
s AS (SELECT entityId, _ord, generate_subscripts(slots, 1) AS pos, unnest(slots) AS host_id FROM sl),
h AS (
  SELECT entityId AS hid, _ord AS hord,
         coalesce(array_to_string(list_filter(ipAddresses, lambda x: x IS NOT NULL), ', '), '') AS ip
  FROM hosts),
e AS (SELECT s.*, h.hord, coalesce(h.ip, '') AS ip FROM s LEFT JOIN h ON s.host_id = h.hid),
agg AS (
  SELECT entityId,
         string_agg(host_id, ', ' ORDER BY _ord, pos, hord) AS runs,
         string_agg(ip, ', ' ORDER BY _ord, pos, hord) AS ips
  FROM e GROUP BY entityId),
attr AS (
  SELECT entityId,
         arg_min(displayName, _ord) FILTER (WHERE displayName IS NOT NULL) AS displayName,
         arg_min(softwareTechnologies, _ord) FILTER (WHERE softwareTechnologies IS NOT NULL) AS softwareTechnologies,
         arg_min(coalesce(array_to_string(list_filter(toRelationships.isInstanceOf, lambda x: x IS NOT NULL), ', '), ''), _ord) AS members,
         arg_min(tags, _ord) FILTER (WHERE tags IS NOT NULL) AS tags,
         min(_ord) AS _ord
  FROM g GROUP BY entityId)
SELECT attr.entityId, attr.displayName, attr.softwareTechnologies, agg.runs AS fromRelationships_runsOn,
       attr.members AS toRelationships_isInstanceOf, attr.tags, agg.ips AS ipAddress, attr._ord
FROM attr JOIN agg USING (entityId)
