SELECT
    file_day, coalesce(r.reason, 'kept') AS reason, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY file_day) AS day_share
FROM checked_reports r
GROUP BY file_day, r.reason
