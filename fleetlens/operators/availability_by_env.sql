-- Daily availability per environment tag of the probed hosts.
WITH ps AS (SELECT DISTINCT probe_id, host, interface, ts, received_at, output FROM probes),
pls AS (
  SELECT *, list_filter(regexp_split_to_array(output, '\r\n|\r|\n'), lambda x: contains(x, 'Link detected')) AS m FROM ps),
s AS (
  SELECT probe_id, host, interface, ts, received_at,
         CAST(CASE WHEN len(m) = 1 THEN CASE WHEN regexp_matches(m[1], '(^|[ \t])yes[ \t]*$') THEN 1 ELSE 0 END END AS INTEGER) AS status
  FROM pls),
ent AS (
  SELECT 'host' AS kind, entityId, displayName, _ord, tags FROM hosts
  UNION ALL SELECT 'process' AS kind, entityId, displayName, _ord, tags FROM processes
  UNION ALL SELECT 'process_group' AS kind, entityId, displayName, _ord, tags FROM process_groups
  UNION ALL SELECT 'service' AS kind, entityId, displayName, _ord, tags FROM services),
arr AS (
  SELECT *, from_json(tags, '["JSON"]') AS els FROM ent
  WHERE CASE WHEN json_valid(tags) THEN json_type(tags) = 'ARRAY' ELSE false END),
xel AS (SELECT *, CAST(generate_subscripts(els, 1) - 1 AS INTEGER) AS pos, unnest(els) AS el FROM arr),
obj AS (SELECT * FROM xel WHERE json_type(el) = 'OBJECT'),
ti AS (SELECT kind, entityId, _ord, pos, CASE WHEN json_type(el -> 'context') = 'VARCHAR' THEN el ->> 'context' END AS context, CASE WHEN json_type(el -> 'key') = 'VARCHAR' THEN el ->> 'key' END AS tag_key, CASE WHEN json_type(el -> 'value') = 'VARCHAR' THEN el ->> 'value' END AS tag_value FROM obj),
firstrow AS (SELECT entityId, min(_ord) AS _ord FROM hosts GROUP BY entityId),
env AS (
  SELECT entityId AS host, env FROM (
    SELECT ti.entityId, ti.tag_value AS env, row_number() OVER (PARTITION BY ti.entityId ORDER BY ti.pos) AS rn
    FROM ti JOIN firstrow f ON ti.entityId = f.entityId AND ti._ord = f._ord
    WHERE ti.kind = 'host' AND ti.tag_key = 'env')
  WHERE rn = 1),
d AS (
  SELECT CASE WHEN env.host IS NULL THEN 'unknown' ELSE env.env END AS env, (DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER)) AS day, s.host, s.status
  FROM s LEFT JOIN env ON s.host = env.host)
SELECT env, day, count(DISTINCT host) AS hosts, count(status) AS samples, count(*) FILTER (WHERE status = 1) AS up,
       CASE WHEN count(status) > 0 THEN (count(*) FILTER (WHERE status = 1)) / count(status) END AS availability
FROM d GROUP BY env, day
