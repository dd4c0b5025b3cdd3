SELECT mmsi, ts, t, lat, lon, sog, voyage_no FROM voyage_pings WHERE coalesce(step_sec, 1) > 0
