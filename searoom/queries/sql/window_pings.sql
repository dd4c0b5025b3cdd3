WITH sides AS (
    SELECT *, unnest(['a', 'b']) AS side, unnest([mmsi_a, mmsi_b]) AS mmsi FROM search_encounters
)
SELECT
    encounter, mmsi_a, mmsi_b, side, p.mmsi, seq, ts, lat, lon, sog,
    t - epoch(collision_ts)::BIGINT AS dt_sec,
    CASE
        WHEN dt_sec BETWEEN -600 AND -180 THEN 'pre'
        WHEN dt_sec BETWEEN -60 AND 60 THEN 'near'
        WHEN dt_sec BETWEEN 180 AND 600 THEN 'post'
    END AS phase,
    6378137 * radians(lon) AS x_m,
    6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) AS y_m
FROM sides s JOIN kept_pings p
    ON s.scope = p.scope AND s.mmsi = p.mmsi
    AND ts BETWEEN collision_ts - INTERVAL 600 SECOND AND collision_ts + INTERVAL 600 SECOND
