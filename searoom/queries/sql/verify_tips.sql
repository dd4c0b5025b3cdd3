-- using requested_searches = tip_searches
-- using closest_pairs = tipped_pairs
SELECT
    tip_id,
    CASE
        WHEN (
            regexp_full_match(one_id, '[2-7][0-9]{8}') AND one_id <> repeat(one_id[1], 9)
            AND regexp_full_match(other_id, '[2-7][0-9]{8}') AND other_id <> repeat(other_id[1], 9)
            AND one_id <> other_id
        ) IS NOT TRUE THEN 'bad_ids'
        WHEN tip_t IS NULL THEN 'no_time'
        WHEN tier IS NULL THEN 'not_found'
        ELSE 'found'
    END AS status,
    collision_ts, dist_km, validation_score, tier
FROM timed_tips LEFT JOIN assessed_encounters ON search = tip_id
