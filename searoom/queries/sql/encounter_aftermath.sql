WITH sides AS (
    SELECT
        mmsi_a, mmsi_b, epoch(collision_ts) AS met,
        unnest(['a', 'b']) AS side, unnest([mmsi_a, mmsi_b]) AS mmsi
    FROM labelled_encounters
)
SELECT
    mmsi_a, mmsi_b, side,
    count(*) FILTER (t - met BETWEEN 180 AND 600) AS n_reports,
    count(*) FILTER (t - met BETWEEN 180 AND 600 AND sog >= 0.5) AS n_moving,
    count(*) FILTER (t - met BETWEEN 180 AND 600 AND sog >= 5) AS n_fast,
    CASE
        WHEN n_reports = 0 THEN 'silent'
        WHEN n_moving < n_reports / 2 THEN 'stopped'
        WHEN n_fast < n_reports / 2 THEN 'slowed'
        ELSE 'continued'
    END AS outcome,
    min(ts) FILTER (t - met > 600) AS next_heard_ts
FROM sides LEFT JOIN checked_reports USING (mmsi)
GROUP BY mmsi_a, mmsi_b, side
