WITH vessels AS (
    SELECT
        mmsi, sailed_km, count(tier) AS n_encounters, count(*) FILTER (tier = 'strict') AS n_strict,
        min(dist_km) AS closest_km
    FROM (SELECT mmsi, sum(sailed_km) AS sailed_km FROM voyages GROUP BY mmsi)
    LEFT JOIN (SELECT *, unnest([mmsi_a, mmsi_b]) AS mmsi FROM encounter_tiers) USING (mmsi)
    GROUP BY mmsi, sailed_km
)
SELECT
    *,
    CASE WHEN sailed_km >= 1 THEN 100 * n_encounters / sailed_km END AS encounters_per_100km,
    rank() OVER (ORDER BY n_strict DESC, n_encounters DESC) AS risk_rank
FROM vessels
