-- Speed per probe from the first 'Speed:' line: digits and '+' of its second colon field.
WITH p AS (SELECT DISTINCT probe_id, output FROM probes),
l AS (
  SELECT probe_id,
         list_filter(regexp_split_to_array(output, '\r\n|\r|\n'), lambda x: contains(x, 'Speed:'))[1] AS line
  FROM p),
t AS (SELECT probe_id, regexp_replace(split_part(line, ':', 2), '[^0-9+]', '', 'g') AS speed_text FROM l)
SELECT probe_id, speed_text,
       CASE WHEN regexp_full_match(speed_text, '\+?[0-9]+') THEN TRY_CAST(ltrim(speed_text, '+') AS BIGINT) END AS speed
FROM t
