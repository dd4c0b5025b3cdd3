SELECT mmsi, ts, lat, lon, sog, name, ship_type FROM checked_reports WHERE reason IS NULL
