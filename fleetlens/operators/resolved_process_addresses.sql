-- Each process with the addresses of every host it lists.
WITH x AS (
  SELECT _ord, generate_subscripts(l, 1) AS pos, unnest(l) AS h FROM (
    SELECT _ord, list_filter(fromRelationships.isProcessOf, lambda v: v IS NOT NULL AND v <> '') AS l FROM processes)),
hh AS (
  SELECT entityId AS hid, _ord AS hord, coalesce(array_to_string(list_filter(ipAddresses, lambda v: v IS NOT NULL), ', '), '') AS ip
  FROM hosts),
m AS (SELECT x._ord, x.pos, hh.hord, hh.ip FROM x JOIN hh ON x.h = hh.hid)
SELECT pr.entityId, pr._ord,
       (SELECT count(*) FROM m WHERE m._ord = pr._ord) AS hosts_matched,
       coalesce((SELECT string_agg(ip, ', ' ORDER BY pos, hord) FROM m WHERE m._ord = pr._ord AND ip <> ''), '') AS ipAddress
FROM processes pr
