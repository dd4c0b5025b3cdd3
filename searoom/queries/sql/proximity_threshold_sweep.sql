WITH limits AS (
    SELECT *, unnest([10, 30, 90, 180]) AS max_sec
    FROM (SELECT unnest([50, 150, 500, 1000]) AS max_dist_m)
), sides AS (
    SELECT *, unnest([mmsi_a, mmsi_b]) AS mmsi FROM nearby_pings
)
SELECT
    max_dist_m, max_sec,
    count(DISTINCT mmsi_a || mmsi_b || ts_a || ts_b) AS n_ping_pairs,
    count(DISTINCT mmsi_a || mmsi_b) AS n_vessel_pairs,
    count(DISTINCT mmsi) AS n_vessels
FROM limits LEFT JOIN sides ON dist_km <= max_dist_m / 1000 AND time_diff_sec <= max_sec
GROUP BY max_dist_m, max_sec
