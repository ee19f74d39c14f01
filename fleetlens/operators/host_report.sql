-- Host report: addresses joined with ', ', null items skipped, '' for a missing list.
SELECT entityId, displayName, tags,
       coalesce(array_to_string(list_filter(ipAddresses, lambda x: x IS NOT NULL), ', '), '') AS ipAddresses,
       _ord
FROM hosts
