SELECT
    *,
    row_number() OVER (ORDER BY search, mmsi_a, mmsi_b) AS encounter,
    row_number() OVER (PARTITION BY search ORDER BY dist_km, time_diff_sec, mmsi_a, mmsi_b)
        AS closeness_rank,
    regexp_matches(
        lower(concat_ws(' ', name_a, name_b, ship_type_a, ship_type_b)),
        'tug|tow|push|slæb|slaeb|bugser|pilot|lods|assist|rescue|sar'
    ) AS is_tug_like
FROM closest_pairs
