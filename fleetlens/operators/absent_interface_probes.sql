-- Probes whose host's latest earlier listing lacks their interface, counted per listing and interface.
WITH known AS (SELECT DISTINCT host, captured_at FROM link_listings WHERE output IS NOT NULL),
names AS (
  SELECT host, captured_at, unnest(regexp_split_to_array(output, '\r\n|\r|\n')) AS line
  FROM link_listings WHERE output IS NOT NULL),
listed AS (
  SELECT DISTINCT host, captured_at, regexp_replace(split_part(line, ':', 2), '^[ \t]+|[ \t]+$', '', 'g') AS interface
  FROM names WHERE contains(line, 'mtu') AND contains(line, ':')),
p AS (SELECT DISTINCT probe_id, host, interface, ts, output FROM probes),
s AS (
  SELECT *, list_filter(regexp_split_to_array(output, '\r\n|\r|\n'), lambda x: contains(x, 'Link detected')) AS m FROM p),
dated AS (
  SELECT s.*, k.captured_at FROM s ASOF JOIN known k ON s.host = k.host AND s.ts >= k.captured_at)
SELECT d.host, d.captured_at, d.interface, count(*) AS probes,
       count(*) FILTER (len(m) = 1 AND regexp_matches(m[1], '(^|[ \t])yes[ \t]*$')) AS up,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM dated d ANTI JOIN listed l ON d.host = l.host AND d.captured_at = l.captured_at AND d.interface = l.interface
GROUP BY ALL
