SELECT
    mmsi_a, mmsi_b, side, phase, count(*) AS n_pings,
    avg(lat) AS mean_lat, avg(lon) AS mean_lon, avg(sog) AS mean_sog
FROM window_pings
WHERE phase IS NOT NULL
GROUP BY ALL
