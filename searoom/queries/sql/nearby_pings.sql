-- Every two pings of different vessels within 180 seconds and 1 km.
WITH reaching AS (
    SELECT *, t // 180 + unnest([-1, 0, 1]) AS period FROM kept_pings
)
SELECT
    a.scope, a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.ts AS ts_a, b.ts AS ts_b,
    a.lat AS lat_a, a.lon AS lon_a, a.sog AS sog_a, b.lat AS lat_b, b.lon AS lon_b, b.sog AS sog_b,
    a.name AS name_a, a.ship_type AS ship_type_a, b.name AS name_b, b.ship_type AS ship_type_b,
    abs(a.t - b.t) AS time_diff_sec,
    km(a.lat, a.lon, b.lat, b.lon) AS dist_km,
    make_timestamp((a.t + b.t + 1) // 2 * 1000000) AS collision_ts,
    (a.lat + b.lat) / 2 AS collision_lat,
    (a.lon + b.lon) / 2 AS collision_lon,
    a.grid_x = b.grid_x AND a.grid_y = b.grid_y AS same_cell,
    [a.seq, b.seq] AS seqs
FROM reaching a JOIN kept_pings b ON a.scope = b.scope AND a.period = b.t // 180
WHERE a.mmsi < b.mmsi AND time_diff_sec <= 180 AND dist_km <= 1
