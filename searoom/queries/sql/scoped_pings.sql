-- The pings to search. Each scope is searched on its own.
SELECT 0 AS scope, mmsi, ts, t, lat, lon, sog, name, ship_type
FROM checked_reports
WHERE reason IS NULL
