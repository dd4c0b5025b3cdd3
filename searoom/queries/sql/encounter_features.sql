SELECT
    mmsi_a, mmsi_b, dist_km, pre_dist_km, near_dist_km, post_dist_km, a_to_near_km, b_to_near_km,
    approach_km, diverge_km, approach_rate_knots, diverge_rate_knots
FROM assessed_encounters
