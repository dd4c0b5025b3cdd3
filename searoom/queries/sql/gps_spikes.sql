SELECT mmsi, seq, ts, lat, lon, prev_km, next_km, spike_kind
FROM judged_pings
WHERE spike_kind IS NOT NULL
