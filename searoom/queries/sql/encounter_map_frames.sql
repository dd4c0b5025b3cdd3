WITH tracks AS (
    SELECT
        encounter, side,
        arg_min(x_m, seq) AS start_x, arg_min(y_m, seq) AS start_y,
        arg_max(x_m, seq) AS end_x, arg_max(y_m, seq) AS end_y,
        min(x_m) AS x0, max(x_m) AS x1, min(y_m) AS y0, max(y_m) AS y1
    FROM window_pings
    GROUP BY ALL
), frames AS (
    SELECT
        mmsi_a, mmsi_b,
        6378137 * radians(collision_lon) AS event_x,
        6378137 * ln(tan(pi() / 4 + radians(collision_lat) / 2)) AS event_y,
        a.start_x AS a_start_x, a.start_y AS a_start_y, a.end_x AS a_end_x, a.end_y AS a_end_y,
        b.start_x AS b_start_x, b.start_y AS b_start_y, b.end_x AS b_end_x, b.end_y AS b_end_y,
        least(event_x, a.x0, b.x0) AS west, greatest(event_x, a.x1, b.x1) AS east,
        least(event_y, a.y0, b.y0) AS south, greatest(event_y, a.y1, b.y1) AS north
    FROM search_encounters e
    JOIN tracks a ON a.encounter = e.encounter AND a.side = 'a'
    JOIN tracks b ON b.encounter = e.encounter AND b.side = 'b'
)
SELECT
    * EXCLUDE (west, east, south, north),
    west - 0.3 * (east - west) - 500 AS min_x, east + 0.3 * (east - west) + 500 AS max_x,
    south - 0.3 * (north - south) - 500 AS min_y, north + 0.3 * (north - south) + 500 AS max_y
FROM frames
