SELECT DISTINCT mmsi, ts, lat, lon, sog FROM timely_pings
