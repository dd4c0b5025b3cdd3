SELECT
    area_id, kind, center_lat, center_lon, radius_nm * 1.852 AS radius_km,
    coalesce(epoch(valid_from), '-infinity') AS from_t,
    coalesce(epoch(valid_to), 'infinity') AS to_t
FROM watch_areas
WHERE isfinite(center_lat) AND isfinite(center_lon) AND NOT isnan(radius_nm)
