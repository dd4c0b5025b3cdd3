SELECT tip_id AS search, 0 AS scope, p.*
FROM timed_tips JOIN close_ping_pairs_complete p
    ON mmsi_a = least(one_id, other_id) AND mmsi_b = greatest(one_id, other_id)
    AND abs(epoch(collision_ts) - tip_t) <= 600
QUALIFY 1 = row_number() OVER (
    PARTITION BY tip_id ORDER BY dist_km, time_diff_sec, collision_ts, ts_a
)
