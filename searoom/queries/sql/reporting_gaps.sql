SELECT
    p.mmsi, p.ts - to_seconds(step_sec) AS start_ts, p.ts AS end_ts, step_sec AS gap_sec,
    count(r.t) AS n_hidden_reports,
    CASE
        WHEN count(r.t) = 0 THEN 'silent'
        WHEN count(*) FILTER (r.slow) > count(r.t) / 2 THEN 'stopped'
        ELSE 'filtered'
    END AS cause
FROM kept_pings p
LEFT JOIN checked_reports r ON r.mmsi = p.mmsi AND r.t > p.t - step_sec AND r.t < p.t
WHERE step_sec > 600
GROUP BY p.mmsi, p.ts, step_sec
