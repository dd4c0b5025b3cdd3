SELECT mmsi_a, mmsi_b, closeness_rank, dist_km, time_diff_sec, collision_ts, is_tug_like
FROM search_encounters
WHERE closeness_rank <= 5000
