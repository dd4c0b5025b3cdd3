WITH measures AS (
    SELECT unnest([
        'all', 'strict', 'relaxed', 'fallback', 'rejected', 'tug_like', 'always_close',
        'stationary', 'thin_context', 'implausible', 'inconsistent', 'sailed_on'
    ]) AS measure
)
SELECT measure, count(tier) AS n_pairs, count(*) FILTER (closeness_rank <= 5000) AS n_closest_pairs
FROM measures LEFT JOIN assessed_encounters ON CASE measure
    WHEN 'all' THEN true
    WHEN 'tug_like' THEN is_tug_like
    WHEN 'always_close' THEN always_close
    WHEN 'stationary' THEN NOT both_moving
    WHEN 'thin_context' THEN NOT enough_track_context
    WHEN 'implausible' THEN NOT plausible_relative_motion
    WHEN 'inconsistent' THEN NOT near_consistent
    WHEN 'sailed_on' THEN NOT post_impact_anomaly
    ELSE tier = measure
END
GROUP BY measure
