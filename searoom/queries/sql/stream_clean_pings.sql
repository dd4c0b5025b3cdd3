SELECT
    mmsi, ts, lat, lon, sog, name, ship_type, file_day,
    CASE WHEN ts::DATE > file_day THEN 'early' WHEN ts::DATE < file_day - 1 THEN 'late'
        ELSE 'timely' END AS arrival
FROM checked_reports
WHERE reason IS NULL
