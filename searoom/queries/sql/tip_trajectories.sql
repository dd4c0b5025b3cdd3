SELECT tip_id, mmsi, ts, (t - tip_t)::BIGINT AS dt_sec, lat, lon, sog
FROM (SELECT DISTINCT tip_id, tip_t, unnest([one_id, other_id]) AS mmsi FROM timed_tips)
JOIN kept_pings USING (mmsi)
WHERE t BETWEEN tip_t - 600 AND tip_t + 600
