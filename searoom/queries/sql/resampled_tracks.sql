SELECT mmsi, ts AS minute_ts, lat, lon, true AS is_observed FROM track_points WHERE t % 60 = 0
UNION ALL
SELECT mmsi, ts + to_seconds(gone), lat + north * (gone / sec), lon + east * (gone / sec), false
FROM (SELECT *, unnest(range(60 - t % 60, sec, 60)) AS gone FROM usable_legs)
