-- The qualifying encounters with names and ship types fit to print.
SELECT
    * EXCLUDE (name_a, ship_type_a, name_b, ship_type_b),
    coalesce(
        regexp_replace(
            regexp_replace(COLUMNS('^(name|ship_type)_[ab]$'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
            '^(|nan|none|null)$', 'N/A', 'i'
        ),
        'N/A'
    ) AS "\0"
FROM assessed_encounters
WHERE tier <> 'rejected'
