WITH solved AS (
    SELECT
        a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.ts AS leg_ts_a, b.ts AS leg_ts_b,
        nullif(a.east * b.north - a.north * b.east, 0) AS turn,
        abs(turn) <= 1e-13 * (abs(a.east) + abs(a.north) + abs(b.east) + abs(b.north)) AS parallel,
        ((b.lon - a.lon) * b.north - (b.lat - a.lat) * b.east) / turn AS fraction_a,
        ((b.lon - a.lon) * a.north - (b.lat - a.lat) * a.east) / turn AS fraction_b,
        a.lat + fraction_a * a.north AS lat,
        a.lon + fraction_a * a.east AS lon,
        b.t - a.t + fraction_b * b.sec - fraction_a * a.sec AS lag
    FROM (SELECT *, t // 1200 + unnest([-1, 0, 1]) AS period FROM usable_legs) a
    JOIN usable_legs b ON a.period = b.t // 1200 AND a.mmsi < b.mmsi
)
SELECT
    mmsi_a, mmsi_b, leg_ts_a, leg_ts_b, lat, lon, fraction_a, fraction_b,
    round(lag)::BIGINT AS lag_sec
FROM solved
WHERE fraction_a BETWEEN 0.000001 AND 0.999999 AND fraction_b BETWEEN 0.000001 AND 0.999999
    AND abs(lag) <= 600 AND NOT parallel
