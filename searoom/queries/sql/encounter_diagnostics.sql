SELECT
    mmsi_a, mmsi_b,
    row_number() OVER (ORDER BY validation_score DESC, mmsi_a, mmsi_b) AS score_rank,
    name_a, ship_type_a, name_b, ship_type_b, collision_ts, collision_lat, collision_lon,
    dist_km, pre_dist_km, near_dist_km, post_dist_km, a_to_near_km, b_to_near_km,
    approach_km, diverge_km, approach_rate_knots, diverge_rate_knots,
    both_moving, is_tug_like, always_close, enough_track_context, plausible_relative_motion,
    near_consistent, post_impact_anomaly, validation_score, tier
FROM assessed_encounters
WHERE closeness_rank <= pair_limit
QUALIFY score_rank <= 50
