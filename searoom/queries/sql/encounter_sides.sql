WITH totals AS (
    SELECT
        encounter, mmsi_a, mmsi_b, side, count(*) AS n_pings, avg(sog) AS mean_sog,
        min(lat) AS south, min(lon) AS west, max(lat) AS north, max(lon) AS east,
        count(*) FILTER (phase = 'pre') AS pre_n,
        avg(lat) FILTER (phase = 'pre') AS pre_lat,
        avg(lon) FILTER (phase = 'pre') AS pre_lon,
        count(*) FILTER (phase = 'near') AS near_n,
        avg(lat) FILTER (phase = 'near') AS near_lat,
        avg(lon) FILTER (phase = 'near') AS near_lon,
        count(*) FILTER (phase = 'post') AS post_n,
        avg(lat) FILTER (phase = 'post') AS post_lat,
        avg(lon) FILTER (phase = 'post') AS post_lon,
        avg(sog) FILTER (phase = 'post') AS post_sog
    FROM window_pings
    GROUP BY ALL
)
SELECT
    *,
    km(south, west, north, east) AS span_km,
    span_km >= 0.05 OR round(mean_sog, 9) >= 0.5 AS moves,
    n_pings >= 3 AND pre_n >= 1 AND near_n >= 1 AS has_context,
    post_n >= 3 AND round(post_sog, 9) >= 5 AS sails_on
FROM totals
