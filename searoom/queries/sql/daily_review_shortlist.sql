SELECT
    collision_ts::DATE AS event_day,
    row_number() OVER (PARTITION BY collision_ts::DATE ORDER BY preference) AS day_rank,
    mmsi_a, name_a, mmsi_b, name_b, collision_ts, dist_km, validation_score, tier
FROM labelled_encounters
QUALIFY day_rank <= 10
