SELECT mmsi_a, mmsi_b, tier, validation_score, dist_km, collision_ts, collision_lat, collision_lon
FROM assessed_encounters
