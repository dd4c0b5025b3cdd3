SELECT mmsi, ts, lat, lon, sog, type_of_mobile, navigational_status, name, ship_type, file_day
FROM checked_reports
