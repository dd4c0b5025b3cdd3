SELECT
    a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.ts AS ts_a, b.ts AS ts_b, abs(a.t - b.t) AS time_diff_sec,
    min(km(a.lat, a.lon, b.lat, b.lon)) AS dist_km
FROM (SELECT *, t // 90 + unnest([-1, 0, 1]) AS period FROM timely_pings) a
JOIN timely_pings b ON a.period = b.t // 90 AND a.mmsi < b.mmsi AND abs(a.t - b.t) <= 90
GROUP BY ALL
HAVING dist_km <= 0.5
