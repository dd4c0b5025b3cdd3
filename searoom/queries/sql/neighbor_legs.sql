SELECT
    mmsi, seq, ts, lat, lon, prev_km, next_km, bridge_km, prev_sec, next_sec, bridge_sec,
    prev_knots, next_knots, bridge_knots
FROM judged_pings
