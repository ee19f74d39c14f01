-- Each response labelled ok, empty, http_error or malformed, with its element count.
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
  FROM gate)
SELECT response_id, kind, outcome, entities FROM gated
