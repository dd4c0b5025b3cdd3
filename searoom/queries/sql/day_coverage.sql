SELECT
    report_day,
    (SELECT count(*) FROM checked_reports WHERE file_day = report_day) AS n_file_rows,
    report_day NOT IN (SELECT file_day FROM checked_reports) AS is_missing,
    (SELECT count(*) FROM checked_reports WHERE ts::DATE = report_day) AS n_dated_rows,
    (SELECT count(DISTINCT hour(ts)) FROM checked_reports WHERE ts::DATE = report_day) AS n_hours
FROM (SELECT DATE '2021-12-01' + n::INT AS report_day FROM range(31) days(n))
