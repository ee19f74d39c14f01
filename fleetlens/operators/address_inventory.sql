-- One row per host address with its position and family.
WITH x AS (
  SELECT entityId, _ord, CAST(generate_subscripts(ipAddresses, 1) - 1 AS INTEGER) AS pos, unnest(ipAddresses) AS address FROM hosts)
SELECT entityId, _ord, pos, address,
       CASE WHEN len(string_split(address, '.')) = 4
                 AND coalesce(list_bool_and(list_transform(string_split(address, '.'),
                       lambda p: regexp_full_match(p, '[0-9]+') AND coalesce(TRY_CAST(p AS DECIMAL(38, 0)) <= 255, false))), false)
            THEN 'ipv4' WHEN contains(address, ':') THEN 'ipv6' ELSE 'other' END AS family
FROM x WHERE address IS NOT NULL
