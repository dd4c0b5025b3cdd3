WITH legs AS (
    SELECT
        mmsi, ts, t, lat, lon,
        lead(t) OVER track - t AS sec,
        lead(lat) OVER track AS to_lat,
        lead(lon) OVER track AS to_lon
    FROM track_points
    WINDOW track AS (PARTITION BY mmsi ORDER BY t)
)
SELECT *, to_lat - lat AS north, to_lon - lon AS east, km(lat, lon, to_lat, to_lon) AS length_km
FROM legs
WHERE sec <= 600 AND NOT (length_km > 1 AND length_km / (sec / 3600) / 1.852 > 60)
