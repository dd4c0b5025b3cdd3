WITH parts AS (
    SELECT DISTINCT
        *,
        regexp_extract(
            collision_ts,
            '^(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(?:Z|([+-])(\d\d:\d\d))?$',
            ['day', 'clock', 'sign', 'shift']
        ) AS iso
    FROM encounter_tips
)
SELECT
    tip_id, trim(mmsi_a, ' ') AS one_id, trim(mmsi_b, ' ') AS other_id,
    coalesce(
        event_sec,
        collision_t_sec,
        epoch(try_strptime(iso.day || ' ' || iso.clock, '%Y-%m-%d %H:%M:%S'))::BIGINT
            - if(iso.sign = '-', -1, 1) * coalesce(epoch(try_cast(iso.shift AS TIME))::BIGINT, 0)
    )::HUGEINT AS tip_t
FROM parts
