SELECT
    *,
    [
        trim(ltrim(translate(lower(name), ' .-', '___'), '#'), '_')
        FOR name IN coalesce(
            regexp_split_to_array(regexp_replace(header_line, '^\s+|\s+$', '', 'g'), '\s*,\s*'), []
        )
    ] AS names,
    (SELECT count(*) FROM delivery_lines WHERE delivery_id = d.delivery_id) AS n_lines
FROM file_deliveries d
