WITH moving AS MATERIALIZED (
    SELECT * FROM checked_reports WHERE reason IS NULL OR reason = 'out_of_scope'
)
SELECT area_id AS scope, mmsi, ts, t, lat, lon, sog, name, ship_type
FROM moving JOIN watched_circles
    ON t >= from_t AND t < to_t AND km(lat, lon, center_lat, center_lon) <= radius_km
