SELECT
    mmsi, row_number() OVER track AS seq, side, if(side = 'a', name_a, name_b) AS vessel_label,
    ts, dt_sec, lat, lon, sog, x_m, y_m,
    lag(ts) OVER track IS NULL AS is_start,
    lead(ts) OVER track IS NULL AS is_end
FROM selected_encounters JOIN window_pings p USING (encounter)
WINDOW track AS (PARTITION BY mmsi ORDER BY p.seq)
