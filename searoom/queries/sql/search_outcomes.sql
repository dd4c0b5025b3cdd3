WITH counts AS (
    SELECT
        s.search,
        count(tier) AS n_validated,
        count(*) FILTER (tier = 'strict') AS n_strict,
        count(*) FILTER (tier = 'relaxed') AS n_relaxed,
        count(*) FILTER (tier = 'fallback') AS n_fallback
    FROM searches s
    LEFT JOIN assessed_encounters e ON e.search = s.search AND closeness_rank <= s.pair_limit
    GROUP BY s.search
)
SELECT
    counts.*, mmsi_a, mmsi_b, collision_ts, collision_lat, collision_lon, dist_km,
    validation_score, tier
FROM counts LEFT JOIN selected_encounters USING (search)
