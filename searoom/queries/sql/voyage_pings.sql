SELECT *, 1 + count(*) FILTER (step_sec > 1800) OVER (PARTITION BY mmsi ORDER BY seq) AS voyage_no
FROM kept_pings
