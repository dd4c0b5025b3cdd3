SELECT mmsi_a, mmsi_b, side, ts, dt_sec, phase, lat, lon, sog FROM window_pings
