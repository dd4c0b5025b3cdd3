WITH texts AS (
    SELECT mmsi, lower(concat(name, ' ', ship_type)) AS vessel_text, count(*) AS n_pings
    FROM kept_pings
    GROUP BY ALL
), matched AS (
    SELECT
        *,
        regexp_matches(vessel_text, 'passenger|ferry|(^|[^\pL\p{Nd}_])hsc($|[^\pL\p{Nd}_])')
            AS is_passenger_like,
        [
            word
            FOR word IN split('tug tow push slæb slaeb bugser pilot lods assist rescue sar', ' ')
            IF contains(vessel_text, word)
        ] AS words
    FROM texts
)
SELECT
    mmsi, vessel_text, is_passenger_like,
    coalesce(array_to_string(words, ','), '') AS tug_words,
    len(words) > 0
        AND NOT regexp_matches(vessel_text, '(^|\PL)(' || array_to_string(words, '|') || ')')
        AS mid_word_only,
    n_pings
FROM matched
WHERE is_passenger_like OR len(words) > 0
