SELECT
    mmsi, voyage_no, min(ts) AS start_ts, max(ts) AS end_ts,
    arg_min(lat, seq) AS start_lat, arg_min(lon, seq) AS start_lon,
    arg_max(lat, seq) AS end_lat, arg_max(lon, seq) AS end_lon,
    count(*) AS n_pings, avg(sog) AS mean_sog,
    coalesce(sum(step_km) FILTER (step_sec BETWEEN 1 AND 1800 AND NOT is_jump), 0) AS sailed_km
FROM voyage_pings
GROUP BY mmsi, voyage_no
