-- using scoped_pings = timely_pings
WITH spells AS (
    SELECT *, count(*) FILTER (prev_sec > 600) OVER (PARTITION BY mmsi ORDER BY seq) AS spell
    FROM judged_pings
)
SELECT
    mmsi, max(ts) AS last_ts, min(ts) AS heard_since, arg_max(lat, seq) AS lat,
    arg_max(lon, seq) AS lon, arg_max(sog, seq) AS sog, count(*) AS n_pings
FROM spells s
GROUP BY mmsi, spell
HAVING arg_max(s.sog, seq) >= 5 AND max(t) + 600 < (SELECT max(t) FROM scoped_pings)
