SELECT
    CASE
        WHEN mmsi IS NULL OR mmsi = '' THEN 'missing'
        WHEN NOT regexp_full_match(mmsi, '[0-9]{9}') THEN 'malformed'
        WHEN mmsi IN (repeat(mmsi[1], 9), '123456789', '012345678', '987654321', '000000001')
            THEN 'dummy'
        WHEN mmsi[1] BETWEEN '2' AND '7' THEN 'ship'
        WHEN mmsi LIKE '00%' THEN 'coast_station'
        WHEN mmsi LIKE '111%' THEN 'aircraft'
        WHEN mmsi LIKE '970%' THEN 'rescue_transmitter'
        WHEN mmsi LIKE '972%' THEN 'man_overboard'
        WHEN mmsi LIKE '974%' THEN 'distress_beacon'
        WHEN mmsi LIKE '99%' THEN 'navigation_aid'
        ELSE 'other'
    END AS id_class,
    count(*) AS n_rows,
    count(DISTINCT mmsi) AS n_ids,
    count(*) / (SELECT count(*) FROM checked_reports) AS row_share
FROM checked_reports
GROUP BY id_class
