-- Group host slots with the addresses of every host row of that id; unmatched slots get ''.
WITH g AS (
  SELECT entityId, _ord,
         string_split(coalesce(array_to_string(list_filter(fromRelationships.runsOn, lambda x: x IS NOT NULL), ', '), ''), ', ') AS slots
  FROM process_groups WHERE entityId IS NOT NULL),
s AS (
  SELECT entityId, _ord, CAST(generate_subscripts(slots, 1) - 1 AS INTEGER) AS pos, unnest(slots) AS host_id FROM g),
h AS (
  SELECT entityId AS hid, coalesce(array_to_string(list_filter(ipAddresses, lambda x: x IS NOT NULL), ', '), '') AS ip
  FROM hosts)
SELECT s.entityId, s._ord, s.pos, s.host_id, coalesce(h.ip, '') AS ipAddress
FROM s LEFT JOIN h ON s.host_id = h.hid
