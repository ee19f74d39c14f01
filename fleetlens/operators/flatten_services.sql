-- Services with group references normalized to PROCESS_GROUP-<text after last '-'>.
SELECT entityId, displayName, softwareTechnologies, webApplicationId, webServerName,
       coalesce(array_to_string(list_transform(
           list_filter(fromRelationships.runsOn, lambda x: x IS NOT NULL AND x <> ''),
           lambda x: 'PROCESS_GROUP-' || regexp_extract(x, '[^-]*$')), ', '), '') AS fromRelationships_runsOn,
       tags, _ord
FROM services
