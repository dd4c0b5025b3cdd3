-- The pings that are no spikes, each with the step from the kept ping before it.
WITH kept AS (
    SELECT
        scope, mmsi, seq, ts, t, lat, lon, sog, name, ship_type,
        t - lag(t) OVER track AS step_sec,
        lag(lat) OVER track AS from_lat,
        lag(lon) OVER track AS from_lon
    FROM judged_pings
    WHERE spike_kind IS NULL
    WINDOW track AS (PARTITION BY scope, mmsi ORDER BY seq)
)
SELECT
    *,
    floor(lon / 0.05e0)::INT AS grid_x,
    floor(lat / 0.05e0)::INT AS grid_y,
    km(from_lat, from_lon, lat, lon) AS step_km,
    step_sec > 0 AND step_km > 1 AND step_km / (step_sec / 3600) / 1.852 > 60 AS is_jump
FROM kept
