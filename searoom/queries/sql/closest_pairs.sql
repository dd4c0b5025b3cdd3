-- Per search and vessel pair, the closest of the ping pairs that the search admits.
WITH pairs AS (
    SELECT search, exclude_passenger, p.*
    FROM searches s JOIN nearby_pings p ON s.scope = p.scope
    WHERE time_diff_sec <= 90 AND dist_km <= 0.5 AND (same_cell OR all_cells)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY search, mmsi_a, mmsi_b, ts_a, ts_b ORDER BY dist_km, seqs
    )
)
SELECT * EXCLUDE (exclude_passenger)
FROM pairs
WHERE NOT exclude_passenger OR NOT regexp_matches(
    lower(concat_ws(' ', name_a, name_b, ship_type_a, ship_type_b)),
    'passenger|ferry|(^|[^\pL\p{Nd}_])hsc($|[^\pL\p{Nd}_])'
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY search, mmsi_a, mmsi_b ORDER BY dist_km, time_diff_sec, collision_ts, ts_a
)
