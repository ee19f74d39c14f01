-- Urls whose latest response is unusable.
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
r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) AS rn,
             count(*) FILTER (WHERE outcome IN ('http_error', 'malformed')) OVER (PARTITION BY url) AS failures
      FROM gated)
SELECT url, kind, response_id, fetched_at, status, outcome, failures FROM r
WHERE rn = 1 AND outcome IN ('http_error', 'malformed')
