SELECT mmsi, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM checked_reports
WHERE mmsi IS NOT NULL
GROUP BY mmsi
QUALIFY approx_rows * 1000 >= total_rows
