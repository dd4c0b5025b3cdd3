SELECT
    coalesce(e.tier, 'not_found') AS tier,
    count(*) AS n_cases,
    count(*) FILTER (is_collision) AS n_collisions,
    n_collisions / n_cases AS collision_rate,
    n_collisions / nullif(sum(n_collisions) OVER (), 0) AS share_of_collisions
FROM labelled_cases c LEFT JOIN encounter_tiers e
    ON c.mmsi_a = e.mmsi_a AND c.mmsi_b = e.mmsi_b AND abs(epoch(collision_ts - event_time)) <= 600
WHERE is_collision IS NOT NULL
GROUP BY e.tier
