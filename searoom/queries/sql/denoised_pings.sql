SELECT mmsi, ts, lat, lon, sog, name, ship_type FROM kept_pings
