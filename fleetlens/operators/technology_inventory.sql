-- Entities and elements per (kind, technology type, edition, version).
WITH ent AS (
  SELECT 'process' AS kind, entityId, softwareTechnologies FROM processes
  UNION ALL SELECT 'process_group' AS kind, entityId, softwareTechnologies FROM process_groups
  UNION ALL SELECT 'service' AS kind, entityId, softwareTechnologies FROM services),
arr AS (
  SELECT *, from_json(softwareTechnologies, '["JSON"]') AS els FROM ent
  WHERE CASE WHEN json_valid(softwareTechnologies) THEN json_type(softwareTechnologies) = 'ARRAY' ELSE false END),
xel AS (SELECT *, CAST(generate_subscripts(els, 1) - 1 AS INTEGER) AS pos, unnest(els) AS el FROM arr),
obj AS (SELECT * FROM xel WHERE json_type(el) = 'OBJECT'),
t AS (SELECT kind, entityId, CASE WHEN json_type(el -> 'type') = 'VARCHAR' THEN el ->> 'type' END AS type, CASE WHEN json_type(el -> 'edition') = 'VARCHAR' THEN el ->> 'edition' END AS edition, CASE WHEN json_type(el -> 'version') = 'VARCHAR' THEN el ->> 'version' END AS version FROM obj)
SELECT kind, type, edition, version, count(DISTINCT entityId) AS entities, count(*) AS elements FROM t GROUP BY ALL
