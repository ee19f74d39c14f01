-- Process groups with host and member lists flattened to ', '-joined text.
SELECT entityId, displayName, softwareTechnologies,
       coalesce(array_to_string(list_filter(fromRelationships.runsOn, lambda x: x IS NOT NULL), ', '), '') AS fromRelationships_runsOn,
       coalesce(array_to_string(list_filter(toRelationships.isInstanceOf, lambda x: x IS NOT NULL), ', '), '') AS toRelationships_isInstanceOf,
       tags, _ord
FROM process_groups
