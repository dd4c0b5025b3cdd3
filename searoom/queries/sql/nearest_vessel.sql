WITH neighbours AS (
    SELECT a.mmsi, minute_ts, b.mmsi AS other, km(a.lat, a.lon, b.lat, b.lon) AS apart_km
    FROM resampled_tracks a JOIN resampled_tracks b USING (minute_ts)
    WHERE a.mmsi <> b.mmsi AND apart_km <= 1.852
)
SELECT
    mmsi, minute_ts, count(other) AS n_neighbors,
    first(other ORDER BY apart_km, other) AS nearest_mmsi, min(apart_km) AS nearest_km
FROM resampled_tracks LEFT JOIN neighbours USING (mmsi, minute_ts)
GROUP BY mmsi, minute_ts
