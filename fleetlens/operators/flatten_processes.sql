-- Processes with host and group id lists flattened to ', '-joined text.
SELECT entityId, displayName, softwareTechnologies,
       coalesce(array_to_string(list_filter(fromRelationships.isProcessOf, lambda x: x IS NOT NULL), ', '), '') AS fromRelationships_isProcessOf,
       coalesce(array_to_string(list_filter(fromRelationships.isInstanceOf, lambda x: x IS NOT NULL), ', '), '') AS fromRelationships_isInstanceOf,
       tags, _ord
FROM processes
