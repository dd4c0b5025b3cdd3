SELECT * EXCLUDE (scope, same_cell, seqs)
FROM nearby_pings
WHERE time_diff_sec <= 90 AND dist_km <= 0.5 AND same_cell
QUALIFY row_number() OVER (PARTITION BY mmsi_a, mmsi_b, ts_a, ts_b ORDER BY dist_km, seqs) = 1
