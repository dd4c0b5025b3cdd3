WITH everything AS (
    SELECT grid_x, grid_y, mmsi, t // 60 AS minute_no FROM kept_pings
    UNION ALL BY NAME
    SELECT
        floor(collision_lon / 0.05e0)::INT AS grid_x, floor(collision_lat / 0.05e0)::INT AS grid_y,
        tier
    FROM encounter_tiers
)
SELECT
    grid_x, grid_y, count(mmsi) AS n_pings, count(DISTINCT mmsi) AS n_vessels,
    count(DISTINCT mmsi || minute_no) AS vessel_minutes,
    count(tier) AS n_encounters, count(*) FILTER (tier = 'strict') AS n_strict,
    60 * n_encounters / nullif(vessel_minutes, 0) AS encounters_per_vessel_hour
FROM everything
GROUP BY grid_x, grid_y
