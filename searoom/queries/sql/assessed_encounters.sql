-- Every encounter of every search with its features, checks, score and tier.
WITH features AS (
    SELECT
        e.*,
        s.* EXCLUDE (search, scope),
        km(a.pre_lat, a.pre_lon, b.pre_lat, b.pre_lon) AS pre_dist_km,
        km(a.near_lat, a.near_lon, b.near_lat, b.near_lon) AS near_dist_km,
        km(a.post_lat, a.post_lon, b.post_lat, b.post_lon) AS post_dist_km,
        km(collision_lat, collision_lon, a.near_lat, a.near_lon) AS a_to_near_km,
        km(collision_lat, collision_lon, b.near_lat, b.near_lon) AS b_to_near_km,
        pre_dist_km - dist_km AS approach_km,
        post_dist_km - dist_km AS diverge_km,
        greatest(approach_km, 0) / (6.5 / 60) / 1.852 AS approach_rate_knots,
        greatest(diverge_km, 0) / (6.5 / 60) / 1.852 AS diverge_rate_knots,
        a.span_km + b.span_km AS spans_km,
        a.moves AND b.moves AS both_moving,
        a.has_context AND b.has_context AS enough_track_context,
        NOT (require_anomaly AND a.sails_on AND b.sails_on) AS post_impact_anomaly
    FROM search_encounters e
    JOIN searches s ON s.search = e.search
    JOIN encounter_sides a ON a.encounter = e.encounter AND a.side = 'a'
    JOIN encounter_sides b ON b.encounter = e.encounter AND b.side = 'b'
), checked AS (
    SELECT
        *,
        (pre_dist_km < 0.15 AND dist_km < 0.15 AND post_dist_km < 0.15) IS TRUE AS always_close,
        (approach_km >= min_approach_km) IS TRUE AS has_approach,
        post_dist_km IS NULL OR diverge_km >= min_diverge_km AS has_divergence,
        dist_km <= 0.05 AS very_close,
        greatest(approach_rate_knots, diverge_rate_knots) <= max_rate_knots
            AS plausible_relative_motion,
        (
            near_dist_km <= max_near_km AND near_dist_km - dist_km <= max_near_excess_km
            AND a_to_near_km <= max_to_near_km AND b_to_near_km <= max_to_near_km
        ) IS TRUE AS near_consistent,
        (has_divergence OR very_close OR dist_km <= 0.15 AND pre_dist_km >= 0.15) IS TRUE
            AS post_condition
    FROM features
)
SELECT
    *,
    2 * least(greatest(approach_km, 0), 3) + 1.2 * least(greatest(diverge_km, 0), 3)
        + 0.1 * spans_km AS reward,
    distance_penalty * dist_km + 10 * coalesce(near_dist_km, 10)
        + 3 * coalesce(a_to_near_km, 10) + 3 * coalesce(b_to_near_km, 10) AS distance_cost,
    100e0 * (is_tug_like::INT + (NOT plausible_relative_motion)::INT + (NOT near_consistent)::INT)
        + 30 * (always_close::INT + (NOT both_moving)::INT + (NOT enough_track_context)::INT)
        + 80 * (NOT post_impact_anomaly)::INT AS flag_cost,
    reward - distance_cost - flag_cost AS validation_score,
    CASE
        WHEN flag_cost > 0 THEN 4
        WHEN post_condition AND (has_approach OR very_close) THEN 1
        WHEN approach_km > 0.01 OR dist_km <= 0.10 OR near_dist_km <= 0.25 THEN 2
        ELSE 3
    END AS tier_no,
    ['strict', 'relaxed', 'fallback', 'rejected'][tier_no] AS tier,
    (tier_no, -validation_score, near_dist_km, dist_km, time_diff_sec, mmsi_a, mmsi_b) AS preference
FROM checked
