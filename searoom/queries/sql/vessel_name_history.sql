WITH seconds AS (
    SELECT mmsi, ts, min(lower(trim(name, ' '))) AS name
    FROM clean_pings
    WHERE lower(trim(name, ' ')) NOT IN ('', 'nan', 'none', 'null')
    GROUP BY mmsi, ts
), marked AS (
    SELECT *, name IS DISTINCT FROM lag(name) OVER (PARTITION BY mmsi ORDER BY ts) AS is_new
    FROM seconds
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY mmsi ORDER BY ts) AS version_no
    FROM marked
)
SELECT
    mmsi, version_no, name, min(ts) AS valid_from,
    lead(min(ts)) OVER (PARTITION BY mmsi ORDER BY version_no) AS valid_to,
    count(*) AS n_seconds
FROM numbered
GROUP BY mmsi, version_no, name
