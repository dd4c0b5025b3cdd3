WITH lacking AS (
    SELECT
        *,
        [n FOR n IN ['timestamp', 'mmsi', 'latitude', 'longitude'] IF n NOT IN names] AS required,
        [
            n FOR n IN ['sog', 'type_of_mobile', 'navigational_status', 'name', 'ship_type']
            IF n NOT IN names
        ] AS optional
    FROM delivery_headers
)
SELECT
    delivery_id,
    coalesce(array_to_string(names, ','), '') AS column_names,
    coalesce(array_to_string(required, ','), '') AS missing_required,
    coalesce(array_to_string(optional, ','), '') AS missing_optional,
    list_unique(names) < len(names) AS has_clash,
    len(required) = 0 AND NOT has_clash AS is_usable,
    n_lines
FROM lacking
