WITH seconds AS (
    SELECT
        mmsi, t, ts, bool_and(at_rest OR slow) AS still, count(*) AS n,
        sum(lat) AS sum_lat, sum(lon) AS sum_lon
    FROM checked_reports
    WHERE in_period AND NOT (malformed OR bad_mmsi OR bad_position OR is_station)
    GROUP BY mmsi, t, ts
), marked AS (
    SELECT *, still <> lag(still) OVER track OR t - lag(t) OVER track > 1800 AS breaks
    FROM seconds
    WINDOW track AS (PARTITION BY mmsi ORDER BY t)
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY mmsi ORDER BY t) AS run FROM marked
), stops AS (
    SELECT
        mmsi, min(ts) AS start_ts, max(ts) AS end_ts, sum(n)::BIGINT AS n_reports,
        sum(sum_lat) / sum(n) AS lat, sum(sum_lon) / sum(n) AS lon
    FROM numbered
    WHERE still
    GROUP BY mmsi, run
    HAVING max(t) - min(t) >= 600
)
SELECT stops.*, area_id
FROM stops LEFT JOIN watched_circles
    ON kind IN ('harbour', 'anchorage') AND km(lat, lon, center_lat, center_lon) <= radius_km
QUALIFY 1 = row_number() OVER (
    PARTITION BY mmsi, start_ts ORDER BY km(lat, lon, center_lat, center_lon), area_id
)
