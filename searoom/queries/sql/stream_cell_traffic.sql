SELECT
    make_timestamp(span * 600000000) AS span_start,
    floor(lon / 0.05e0)::INT AS grid_x, floor(lat / 0.05e0)::INT AS grid_y,
    count(*) AS n_pings, count(DISTINCT mmsi) AS n_vessels, avg(sog) AS mean_sog
FROM (SELECT *, t // 600 - unnest([0, 1]) AS span FROM timely_pings)
GROUP BY ALL
