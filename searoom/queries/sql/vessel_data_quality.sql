WITH received AS (
    SELECT mmsi, count(*) AS n_reports, count(*) FILTER (reason IS NULL) AS n_clean
    FROM checked_reports
    WHERE NOT bad_mmsi
    GROUP BY mmsi
)
SELECT
    *,
    (SELECT count(*) FROM gps_spikes WHERE mmsi = r.mmsi) AS n_spikes,
    (SELECT count(*) FROM kept_pings WHERE mmsi = r.mmsi AND is_jump) AS n_bad_legs_left,
    (SELECT median(step_sec) FROM kept_pings WHERE mmsi = r.mmsi AND step_sec > 0)
        AS median_interval_sec
FROM received r
