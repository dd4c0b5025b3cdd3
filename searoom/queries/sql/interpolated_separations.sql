-- The distance between the two vessels at each second of an encounter's window.
WITH sides AS (
    SELECT
        mmsi_a, mmsi_b, epoch(collision_ts)::BIGINT AS met, unnest([mmsi_a, mmsi_b]) AS mmsi
    FROM search_encounters
), along_legs AS (
    SELECT *, unnest(range(1, sec)) AS gone
    FROM sides JOIN usable_legs USING (mmsi)
    WHERE t BETWEEN met - 1200 AND met + 600
), positions AS (
    SELECT mmsi_a, mmsi_b, mmsi, t, lat, lon
    FROM sides JOIN track_points USING (mmsi)
    WHERE abs(t - met) <= 600
    UNION ALL
    SELECT mmsi_a, mmsi_b, mmsi, t + gone, lat + north * (gone / sec), lon + east * (gone / sec)
    FROM along_legs
    WHERE abs(t + gone - met) <= 600
)
SELECT mmsi_a, mmsi_b, t, km(a.lat, a.lon, b.lat, b.lon) AS apart_km
FROM positions a JOIN positions b USING (mmsi_a, mmsi_b, t)
WHERE a.mmsi < b.mmsi
