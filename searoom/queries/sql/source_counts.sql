SELECT
    file_day,
    count(*) AS n_rows,
    count(DISTINCT received) AS n_distinct_rows,
    count(*) FILTER (ts IS NULL) AS n_no_time,
    count(*) FILTER (ts::DATE < file_day) AS n_late,
    count(*) FILTER (ts::DATE = file_day) AS n_same_day,
    count(*) FILTER (ts::DATE > file_day) AS n_early,
    min(ts) AS first_ts,
    max(ts) AS last_ts
FROM checked_reports
GROUP BY file_day
