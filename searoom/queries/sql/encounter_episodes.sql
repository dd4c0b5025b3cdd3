WITH steps AS (
    SELECT
        *,
        epoch(collision_ts - lag(collision_ts) OVER pair) AS step_sec
    FROM close_ping_pairs_complete
    WINDOW pair AS (PARTITION BY mmsi_a, mmsi_b ORDER BY collision_ts)
), numbered AS (
    SELECT
        *,
        1 + count(*) FILTER (step_sec > 600)
            OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY collision_ts) AS episode_no
    FROM steps
)
SELECT
    mmsi_a, mmsi_b, episode_no, min(collision_ts) AS start_ts, max(collision_ts) AS end_ts,
    epoch(end_ts - start_ts)::BIGINT AS duration_sec, count(*) AS n_ping_pairs,
    min(dist_km) AS min_dist_km
FROM numbered
GROUP BY mmsi_a, mmsi_b, episode_no
