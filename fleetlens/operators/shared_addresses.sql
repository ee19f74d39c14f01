-- Addresses claimed by two or more distinct host ids.
WITH x AS (SELECT DISTINCT entityId, address FROM (SELECT entityId, unnest(ipAddresses) AS address FROM hosts))
SELECT address, count(*) AS hosts, array_to_string(list_sort(list(entityId)), ', ') AS host_ids
FROM x WHERE address IS NOT NULL AND address <> '' GROUP BY address HAVING count(*) >= 2
