WITH courses AS (
    SELECT
        mmsi_a, mmsi_b, side,
        radians(pre_lat) AS from_lat, radians(near_lat) AS to_lat,
        radians(if(abs(near_lon - pre_lon) < 1e-12, 0, near_lon - pre_lon)) AS turn,
        CASE WHEN km(pre_lat, pre_lon, near_lat, near_lon) >= 0.05 THEN (360 + degrees(atan2(
            sin(turn) * cos(to_lat),
            cos(from_lat) * sin(to_lat) - sin(from_lat) * cos(to_lat) * cos(turn)
        ))) % 360 END AS course
    FROM encounter_sides
)
SELECT
    mmsi_a, mmsi_b, a.course AS course_a, b.course AS course_b,
    180 - abs(180 - abs(a.course - b.course)) AS angle_deg,
    CASE
        WHEN angle_deg < 45 THEN 'same_way'
        WHEN angle_deg <= 135 THEN 'crossing'
        WHEN angle_deg > 135 THEN 'head_on'
        ELSE 'unknown'
    END AS meeting_kind
FROM courses a JOIN courses b USING (mmsi_a, mmsi_b)
WHERE a.side = 'a' AND b.side = 'b'
