WITH steps(step_no, reason) AS (
    VALUES (1, 'malformed'), (2, 'bad_mmsi'), (3, 'bad_position'), (4, 'not_under_way'),
        (5, 'slow'), (6, 'out_of_scope'), (7, 'spike')
), removed AS (
    SELECT reason FROM checked_reports UNION ALL SELECT 'spike' FROM gps_spikes
), counted AS (
    SELECT step_no, steps.reason, count(removed.reason) AS rows_removed
    FROM steps LEFT JOIN removed ON steps.reason = removed.reason
    GROUP BY ALL
), remaining AS (
    SELECT
        *,
        ((SELECT count(*) FROM checked_reports) - sum(rows_removed) OVER (ORDER BY step_no))::BIGINT
            AS rows_left
    FROM counted
)
SELECT step_no, reason, rows_left + rows_removed AS rows_in, rows_removed, rows_left FROM remaining
