WITH labelled AS (
    SELECT
        *, strftime(ts, '%Y-%m-%d') AS day,
        coalesce(nullif(lower(trim(ship_type, ' ')), ''), 'undefined') AS class
    FROM kept_pings
)
SELECT
    coalesce(day, 'ALL') AS day_label, coalesce(class, 'ALL') AS ship_class, count(*) AS n_pings,
    count(DISTINCT mmsi) AS n_vessels, avg(sog) AS mean_sog
FROM labelled
GROUP BY CUBE (day, class)
HAVING count(*) > 0
