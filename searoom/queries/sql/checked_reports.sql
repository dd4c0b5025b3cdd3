-- Every raw report with its typed values and the cleaning rules that it fails.
WITH typed AS (
    SELECT
        r AS received,
        trim(mmsi, ' ') AS mmsi,
        CASE WHEN regexp_full_match("timestamp", '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END AS ts,
        try_cast(latitude AS DOUBLE) AS lat,
        try_cast(longitude AS DOUBLE) AS lon,
        coalesce(try_cast(sog AS DOUBLE), 0) AS sog,
        type_of_mobile, navigational_status, name, ship_type, file_day
    FROM raw_reports r
), tested AS (
    SELECT
        *,
        epoch(ts)::BIGINT AS t,
        mmsi IS NULL OR ts IS NULL OR lat IS NULL OR lon IS NULL AS malformed,
        NOT regexp_full_match(mmsi, '[2-7][0-9]{8}') OR mmsi = repeat(mmsi[1], 9) AS bad_mmsi,
        NOT (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
            OR (abs(lat) < 0.001 AND abs(lon) < 0.001) AS bad_position,
        coalesce(lower(trim(type_of_mobile, ' ')), '') IN
            ('base station', 'base_station', 'aton', 'aid to navigation', 'aid_to_navigation')
            AS is_station,
        coalesce(lower(trim(navigational_status, ' ')), '') IN ('at anchor', 'moored') AS at_rest,
        sog < 0.5 AS slow,
        ts >= '2021-12-01' AND ts < '2022-01-01' AS in_period,
        CASE WHEN NOT bad_position THEN NOT in_period OR km(lat, lon, 55.225, 14.245) > 92.6 END
            AS out_of_scope
    FROM typed
)
SELECT
    *,
    CASE WHEN malformed THEN 'malformed' ELSE concat_ws(
        ',',
        CASE WHEN bad_mmsi THEN 'bad_mmsi' END,
        CASE WHEN bad_position THEN 'bad_position' END,
        CASE WHEN is_station OR at_rest THEN 'not_under_way' END,
        CASE WHEN slow THEN 'slow' END,
        CASE WHEN out_of_scope THEN 'out_of_scope' END
    ) END AS all_reasons,
    nullif(split_part(all_reasons, ',', 1), '') AS reason
FROM tested
