-- Link status per probe: the single 'Link detected' line ending in the word yes -> 1, else 0; none or several -> null.
WITH p AS (SELECT DISTINCT probe_id, output FROM probes),
l AS (
  SELECT probe_id,
         list_filter(regexp_split_to_array(output, '\r\n|\r|\n'), lambda x: contains(x, 'Link detected')) AS m
  FROM p)
SELECT probe_id,
       CAST(CASE WHEN len(m) = 1 THEN CASE WHEN regexp_matches(m[1], '(^|[ \t])yes[ \t]*$') THEN 1 ELSE 0 END END AS INTEGER) AS status
FROM l
