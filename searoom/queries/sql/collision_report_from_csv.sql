-- using raw_reports = load_csv_reports
SELECT
    mmsi_a, name_a, ship_type_a, mmsi_b, name_b, ship_type_b,
    collision_ts, collision_lat, collision_lon, dist_m, validation_score, tier,
    (SELECT count(*) FROM raw_reports) AS n_raw_rows,
    (SELECT count(*) FROM kept_pings) AS n_pings
FROM collision_report
