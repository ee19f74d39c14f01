-- One row per element of each ok response.
WITH gate AS (
  SELECT *,
         CASE WHEN status IS DISTINCT FROM 200 THEN 'http_error'
              WHEN body IS NULL THEN 'malformed'
              WHEN NOT json_valid(body) THEN 'malformed'
              WHEN json_type(body) <> 'ARRAY' THEN 'malformed'
              WHEN json_array_length(body) = 0 THEN 'empty'
              ELSE 'ok' END AS outcome
  FROM responses),
gated AS (
  SELECT *, CASE WHEN outcome IN ('ok', 'empty') THEN CAST(json_array_length(body) AS INTEGER) END AS entities
  FROM gate),
ok AS (SELECT response_id, kind, from_json(body, '["JSON"]') AS els FROM gated WHERE outcome = 'ok'),
x AS (SELECT response_id, kind, CAST(generate_subscripts(els, 1) - 1 AS INTEGER) AS pos, unnest(els) AS el FROM ok)
SELECT response_id, kind, pos,
       CASE WHEN json_type(el) = 'OBJECT' AND json_type(el -> 'entityId') = 'VARCHAR' THEN el ->> 'entityId' END AS entityId,
       CASE WHEN json_type(el) = 'OBJECT' AND json_type(el -> 'displayName') = 'VARCHAR' THEN el ->> 'displayName' END AS displayName
FROM x
