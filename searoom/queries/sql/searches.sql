-- Every search with all of its settings.
WITH padded AS (
    SELECT * FROM requested_searches
    UNION ALL BY NAME
    SELECT
        NULL AS all_cells, NULL AS pair_limit, NULL AS exclude_passenger, NULL AS require_anomaly,
        NULL AS min_approach_km, NULL AS min_diverge_km, NULL AS max_rate_knots,
        NULL AS max_near_km, NULL AS max_near_excess_km, NULL AS max_to_near_km,
        NULL AS distance_penalty
    WHERE false
)
SELECT
    search,
    scope,
    coalesce(all_cells::BOOLEAN, false) AS all_cells,
    coalesce(pair_limit, 5000) AS pair_limit,
    coalesce(exclude_passenger::BOOLEAN, true) AS exclude_passenger,
    coalesce(require_anomaly::BOOLEAN, true) AS require_anomaly,
    coalesce(min_approach_km, 0.05) AS min_approach_km,
    coalesce(min_diverge_km, 0.03) AS min_diverge_km,
    coalesce(max_rate_knots, 80) AS max_rate_knots,
    coalesce(max_near_km, 0.75) AS max_near_km,
    coalesce(max_near_excess_km, 0.75) AS max_near_excess_km,
    coalesce(max_to_near_km, 1.25) AS max_to_near_km,
    coalesce(distance_penalty, 25) AS distance_penalty
FROM padded
