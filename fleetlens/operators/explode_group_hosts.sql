-- One row per host slot of each identified group; '' for a group without hosts.
WITH g AS (
  SELECT entityId, _ord,
         string_split(coalesce(array_to_string(list_filter(fromRelationships.runsOn, lambda x: x IS NOT NULL), ', '), ''), ', ') AS slots
  FROM process_groups WHERE entityId IS NOT NULL)
SELECT entityId, _ord, CAST(generate_subscripts(slots, 1) - 1 AS INTEGER) AS pos, unnest(slots) AS host_id
FROM g
