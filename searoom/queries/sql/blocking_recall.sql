WITH tested AS (
    SELECT
        *,
        floor(epoch(ts_a) / 180) = floor(epoch(ts_b) / 180) AS same_block,
        floor((epoch(ts_a) + 90) / 180) = floor((epoch(ts_b) + 90) / 180) AS same_shifted_block,
        EXISTS (
            SELECT 1 FROM (VALUES (0, 0), (0, 0.5), (0.5, 0), (0.5, 0.5)) shifts(sx, sy)
            WHERE floor(lon_a / 0.05e0 + sx) = floor(lon_b / 0.05e0 + sx)
                AND floor(lat_a / 0.05e0 + sy) = floor(lat_b / 0.05e0 + sy)
        ) AS same_shifted_cell
    FROM nearby_pings
    WHERE time_diff_sec <= 90 AND dist_km <= 0.5
), modes(time_shift, space_shift) AS (
    VALUES (false, false), (false, true), (true, false), (true, true)
)
SELECT
    time_shift, space_shift,
    count(DISTINCT mmsi_a || mmsi_b || ts_a || ts_b) AS n_ping_pairs,
    count(DISTINCT mmsi_a || mmsi_b) AS n_vessel_pairs,
    n_ping_pairs / (SELECT nullif(count(*), 0) FROM close_ping_pairs_complete) AS recall
FROM modes LEFT JOIN tested
    ON (same_block OR time_shift AND same_shifted_block)
    AND (same_cell OR space_shift AND same_shifted_cell)
GROUP BY time_shift, space_shift
