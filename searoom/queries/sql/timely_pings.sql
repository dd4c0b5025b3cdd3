SELECT 0 AS scope, mmsi, ts, t, lat, lon, sog, name, ship_type
FROM checked_reports
WHERE reason IS NULL AND ts::DATE IN (file_day, file_day - 1)
