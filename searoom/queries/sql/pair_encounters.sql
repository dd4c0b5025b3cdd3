SELECT
    mmsi_a, mmsi_b, ts_a, ts_b, name_a, ship_type_a, name_b, ship_type_b, time_diff_sec, dist_km,
    collision_ts, collision_lat, collision_lon, is_tug_like
FROM search_encounters
