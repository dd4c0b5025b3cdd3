WITH charted AS (
    SELECT mmsi, minute_ts, lon * 111.195 * cos(radians(55.225)) AS x, lat * 111.195 AS y
    FROM resampled_tracks
), moving AS (
    SELECT n.*, n.x - p.x AS dx, n.y - p.y AS dy
    FROM charted n
    JOIN charted p ON p.mmsi = n.mmsi AND p.minute_ts = n.minute_ts - INTERVAL 1 MINUTE
), relative AS (
    SELECT
        a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, minute_ts,
        b.x - a.x AS rx, b.y - a.y AS ry, b.dx - a.dx AS vx, b.dy - a.dy AS vy,
        -(rx * vx + ry * vy) / (vx * vx + vy * vy) AS minutes
    FROM moving a JOIN moving b USING (minute_ts)
    WHERE a.mmsi < b.mmsi AND sqrt(vx * vx + vy * vy) >= 0.01
), approaches AS (
    SELECT
        mmsi_a, mmsi_b, minute_ts, sqrt(rx * rx + ry * ry) AS range_km, minutes * 60 AS tcpa_sec,
        sqrt(pow(rx + vx * minutes, 2) + pow(ry + vy * minutes, 2)) AS dcpa_km
    FROM relative
)
SELECT * REPLACE (if(dcpa_km < 0.001, 0, dcpa_km) AS dcpa_km)
FROM approaches
WHERE range_km <= 3.704 AND tcpa_sec BETWEEN 1 AND 600 AND dcpa_km <= 0.5
