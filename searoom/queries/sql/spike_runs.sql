WITH cut AS (
    SELECT *, count(*) FILTER (jumps_in) OVER (PARTITION BY mmsi ORDER BY seq) AS piece
    FROM judged_pings
), pieces AS (
    SELECT
        mmsi, min(seq) AS first_seq, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_pings,
        arg_min(prev_km, seq) AS jump_km
    FROM cut
    GROUP BY mmsi, piece
)
SELECT r.*
FROM pieces r
JOIN judged_pings p ON p.mmsi = r.mmsi AND p.seq = r.first_seq - 1
JOIN judged_pings n ON n.mmsi = r.mmsi AND n.seq = r.first_seq + r.n_pings
WHERE n_pings BETWEEN 2 AND 5
    AND km(p.lat, p.lon, n.lat, n.lon) <= greatest(1, 60 * 1.852 * (n.t - p.t) / 3600)
