WITH seconds AS (
    SELECT
        mmsi, ts, count(*) AS n_pings, count(DISTINCT (lat, lon)) AS n_positions,
        min(lat) AS south, min(lon) AS west, max(lat) AS north, max(lon) AS east
    FROM clean_pings
    GROUP BY mmsi, ts
)
SELECT mmsi, ts, n_pings, n_positions, km(south, west, north, east) AS spread_km
FROM seconds
WHERE n_pings > 1
