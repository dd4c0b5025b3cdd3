SELECT
    shift_sec, (t + shift_sec) // 180 AS time_bucket, grid_x, grid_y, mmsi, ts, lat, lon,
    count(*) AS copies
FROM (SELECT *, unnest([0, 90]) AS shift_sec FROM kept_pings)
GROUP BY shift_sec, grid_x, grid_y, mmsi, t, ts, lat, lon, sog, name, ship_type
