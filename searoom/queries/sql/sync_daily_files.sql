WITH RECURSIVE attempts AS (
    SELECT *, row_number() OVER (PARTITION BY file_day ORDER BY delivered_at, delivery_id) AS turn
    FROM delivery_headers
), days AS (
    SELECT DATE '2021-12-01' + n::INT AS file_day FROM range(31) numbers(n)
    UNION SELECT file_day FROM attempts
), replay AS (
    SELECT file_day, 0::BIGINT AS turn, '' AS outcome, NULL::BIGINT AS held FROM days
    UNION ALL
    SELECT
        a.file_day, a.turn,
        CASE WHEN held IS NOT NULL AND NOT forced THEN 'skipped' WHEN complete THEN 'stored'
            ELSE 'failed' END,
        CASE WHEN held IS NOT NULL AND NOT forced THEN held WHEN complete THEN delivery_id END
    FROM replay r JOIN attempts a ON a.file_day = r.file_day AND a.turn = r.turn + 1
), totals AS (
    SELECT
        file_day, last(held ORDER BY turn) AS held_delivery_id,
        count(*) FILTER (outcome = 'stored') AS n_stored,
        count(*) FILTER (outcome = 'skipped') AS n_skipped,
        count(*) FILTER (outcome = 'failed') AS n_failed
    FROM replay
    GROUP BY file_day
)
SELECT
    totals.file_day, held_delivery_id, held_delivery_id IS NULL AS is_missing,
    coalesce(n_lines, 0) AS n_lines, n_stored, n_skipped, n_failed
FROM totals LEFT JOIN attempts ON delivery_id = held_delivery_id
