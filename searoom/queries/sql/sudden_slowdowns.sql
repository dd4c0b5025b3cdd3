WITH means AS (
    SELECT
        *,
        row_number() OVER track AS place,
        round(avg(sog) OVER (track RANGE BETWEEN 600 PRECEDING AND 180 PRECEDING), 9) AS earlier,
        round(avg(sog) OVER (track RANGE BETWEEN 180 FOLLOWING AND 600 FOLLOWING), 9) AS later
    FROM track_points
    WINDOW track AS (PARTITION BY mmsi ORDER BY t)
), slowing AS (
    SELECT *, place - row_number() OVER (PARTITION BY mmsi ORDER BY t) AS run
    FROM means
    WHERE earlier >= 5 AND later < earlier / 2
)
SELECT
    mmsi, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_points,
    arg_min(lat, t) AS lat, arg_min(lon, t) AS lon,
    arg_min(earlier, t) AS sog_before, arg_min(later, t) AS sog_after
FROM slowing
GROUP BY mmsi, run
