SELECT mmsi_a, mmsi_b, side, n_pings, mean_sog, span_km FROM encounter_sides
