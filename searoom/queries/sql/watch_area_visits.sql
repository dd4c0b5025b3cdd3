WITH inside AS (
    SELECT
        area_id, mmsi, t, ts, sog, t - lag(t) OVER (PARTITION BY area_id, mmsi ORDER BY t) AS pause
    FROM kept_pings JOIN watched_circles
        ON t >= from_t AND t < to_t AND km(lat, lon, center_lat, center_lon) <= radius_km
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY area_id, mmsi ORDER BY t) AS visit
    FROM inside
)
SELECT
    area_id, mmsi, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_pings, avg(sog) AS mean_sog
FROM numbered
GROUP BY area_id, mmsi, visit
