WITH records AS (
    SELECT
        h.file_day, names,
        [
            nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
            FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)
        ] AS fields
    FROM delivery_headers h
    JOIN header_audit USING (delivery_id)
    JOIN delivery_lines USING (delivery_id)
    JOIN sync_daily_files ON held_delivery_id = h.delivery_id
    WHERE is_usable AND trim(line, ' ') <> '' AND line <> header_line
)
SELECT
    file_day,
    fields[list_position(names, 'mmsi')] AS mmsi,
    fields[list_position(names, 'timestamp')] AS "timestamp",
    fields[list_position(names, 'latitude')] AS latitude,
    fields[list_position(names, 'longitude')] AS longitude,
    fields[list_position(names, 'sog')] AS sog,
    fields[list_position(names, 'type_of_mobile')] AS type_of_mobile,
    fields[list_position(names, 'navigational_status')] AS navigational_status,
    fields[list_position(names, 'name')] AS name,
    fields[list_position(names, 'ship_type')] AS ship_type
FROM records
