WITH per_vessel AS (
    SELECT shift_sec, (t + shift_sec) // 180 AS time_bucket, grid_x, grid_y, mmsi, count(*) AS n
    FROM (SELECT *, unnest([0, 90]) AS shift_sec FROM kept_pings)
    GROUP BY ALL
)
SELECT
    shift_sec, time_bucket, grid_x, grid_y, sum(n)::BIGINT AS n_pings, count(*) AS n_vessels,
    ((sum(n) * sum(n) - sum(n * n)) // 2)::BIGINT AS n_comparisons
FROM per_vessel
GROUP BY ALL
HAVING count(*) > 1
