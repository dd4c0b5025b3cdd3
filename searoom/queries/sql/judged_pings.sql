-- Every ping with its place in the track, its three legs and the verdict of the spike rule.
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY scope, mmsi
            ORDER BY t, lat, lon, sog, name NULLS FIRST, ship_type NULLS FIRST
        ) AS seq
    FROM scoped_pings
), legs AS (
    SELECT
        c.*,
        coalesce(km(p.lat, p.lon, c.lat, c.lon), 0) AS prev_km,
        coalesce(km(c.lat, c.lon, n.lat, n.lon), 0) AS next_km,
        coalesce(km(p.lat, p.lon, n.lat, n.lon), 0) AS bridge_km,
        c.t - p.t AS prev_sec,
        n.t - c.t AS next_sec,
        n.t - p.t AS bridge_sec
    FROM numbered c
    LEFT JOIN numbered p ON p.scope = c.scope AND p.mmsi = c.mmsi AND p.seq = c.seq - 1
    LEFT JOIN numbered n ON n.scope = c.scope AND n.mmsi = c.mmsi AND n.seq = c.seq + 1
)
SELECT
    *,
    if(prev_sec > 0, prev_km / (prev_sec / 3600) / 1.852, 0) AS prev_knots,
    if(next_sec > 0, next_km / (next_sec / 3600) / 1.852, 0) AS next_knots,
    if(bridge_sec > 0, bridge_km / (bridge_sec / 3600) / 1.852, 0) AS bridge_knots,
    prev_km > 1 AND prev_knots > 60 AS jumps_in,
    next_km > 1 AND next_knots > 60 AS jumps_out,
    CASE
        WHEN jumps_in AND jumps_out AND NOT (bridge_km > 1 AND bridge_knots > 60) THEN 'isolated'
        WHEN prev_sec IS NULL AND jumps_out THEN 'first'
        WHEN next_sec IS NULL AND jumps_in THEN 'last'
    END AS spike_kind
FROM legs
