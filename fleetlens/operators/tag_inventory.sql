-- One row per tag object of every entity.
WITH ent AS (
  SELECT 'host' AS kind, entityId, displayName, _ord, tags FROM hosts
  UNION ALL SELECT 'process' AS kind, entityId, displayName, _ord, tags FROM processes
  UNION ALL SELECT 'process_group' AS kind, entityId, displayName, _ord, tags FROM process_groups
  UNION ALL SELECT 'service' AS kind, entityId, displayName, _ord, tags FROM services),
arr AS (
  SELECT *, from_json(tags, '["JSON"]') AS els FROM ent
  WHERE CASE WHEN json_valid(tags) THEN json_type(tags) = 'ARRAY' ELSE false END),
xel AS (SELECT *, CAST(generate_subscripts(els, 1) - 1 AS INTEGER) AS pos, unnest(els) AS el FROM arr),
obj AS (SELECT * FROM xel WHERE json_type(el) = 'OBJECT'),
ti AS (SELECT kind, entityId, _ord, pos, CASE WHEN json_type(el -> 'context') = 'VARCHAR' THEN el ->> 'context' END AS context, CASE WHEN json_type(el -> 'key') = 'VARCHAR' THEN el ->> 'key' END AS tag_key, CASE WHEN json_type(el -> 'value') = 'VARCHAR' THEN el ->> 'value' END AS tag_value FROM obj)
SELECT kind, entityId, _ord, pos, context, tag_key, tag_value FROM ti
