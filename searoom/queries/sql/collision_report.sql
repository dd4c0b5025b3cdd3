SELECT
    mmsi_a, name_a, ship_type_a, mmsi_b, name_b, ship_type_b, collision_ts,
    round(collision_lat::VARCHAR::DECIMAL(38, 20), 6)::DOUBLE AS collision_lat,
    round(collision_lon::VARCHAR::DECIMAL(38, 20), 6)::DOUBLE AS collision_lon,
    round(dist_km * 1000, 1) AS dist_m,
    round(pre_dist_km * 1000, 1) AS pre_dist_m,
    round(near_dist_km * 1000, 1) AS near_dist_m,
    round(post_dist_km * 1000, 1) AS post_dist_m,
    round(a_to_near_km * 1000, 1) AS a_to_near_m,
    round(b_to_near_km * 1000, 1) AS b_to_near_m,
    round(approach_km * 1000, 1) AS approach_m,
    round(diverge_km * 1000, 1) AS diverge_m,
    round(approach_rate_knots, 1) AS approach_rate_knots,
    round(diverge_rate_knots, 1) AS diverge_rate_knots,
    near_consistent, post_impact_anomaly, is_tug_like,
    round(validation_score, 3) AS validation_score,
    tier
FROM selected_encounters
