SELECT
    mmsi, name, count(*) AS n_pings, min(ts) AS first_ts, max(ts) AS last_ts,
    min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM clean_pings
WHERE regexp_matches(lower(name), 'scot|karin|høj|hoej|hoj')
GROUP BY mmsi, name
ORDER BY n_pings DESC, mmsi, name
LIMIT 100
