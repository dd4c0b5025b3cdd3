SELECT
    mmsi_a, mmsi_b, mmsi AS witness_mmsi, count(*) AS n_pings,
    min(ts) AS first_ts, max(ts) AS last_ts,
    min(km(collision_lat, collision_lon, lat, lon)) AS min_dist_km
FROM labelled_encounters JOIN kept_pings
    ON ts BETWEEN collision_ts - INTERVAL 600 SECOND AND collision_ts + INTERVAL 600 SECOND
WHERE mmsi NOT IN (mmsi_a, mmsi_b) AND km(collision_lat, collision_lon, lat, lon) <= 1.852
GROUP BY mmsi_a, mmsi_b, mmsi
