SELECT
    mmsi_a, mmsi_b, both_moving, always_close, enough_track_context, has_approach, has_divergence,
    very_close, plausible_relative_motion, near_consistent, post_condition, post_impact_anomaly
FROM assessed_encounters
