SELECT 'wide' AS search, 0 AS scope, true AS all_cells, 30000 AS pair_limit
UNION ALL BY NAME
SELECT
    'loose' AS search, 0 AS scope, true AS all_cells, 30000 AS pair_limit,
    0.03 AS min_approach_km, 0.02 AS min_diverge_km, 100 AS max_rate_knots,
    1.0 AS max_near_km, 1.0 AS max_near_excess_km, 1.5 AS max_to_near_km
