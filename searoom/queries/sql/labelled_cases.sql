SELECT
    least(trim(r.mmsi_a, ' '), trim(r.mmsi_b, ' ')) AS mmsi_a,
    greatest(trim(r.mmsi_a, ' '), trim(r.mmsi_b, ' ')) AS mmsi_b,
    make_timestamp(epoch_us(r.event_time)) AS event_time,
    last(verdict ORDER BY reviewed_at, review_id) FILTER (verdict IS NOT NULL) = 'collision'
        AS is_collision
FROM encounter_reviews r
GROUP BY 1, 2, 3
