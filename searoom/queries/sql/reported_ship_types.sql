WITH counted AS (
    SELECT mmsi, lower(trim(ship_type, ' ')) AS kind, count(*) AS n FROM kept_pings GROUP BY ALL
)
SELECT
    mmsi,
    first(kind ORDER BY n DESC, kind) FILTER (kind NOT IN ('', 'undefined')) AS reported_type,
    CASE WHEN reported_type IS NULL THEN 'unlabelled' WHEN mmsi[9] IN ('0', '1') THEN 'test'
        ELSE 'train' END AS data_split
FROM counted
GROUP BY mmsi
