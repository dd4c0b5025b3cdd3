SELECT *
FROM labelled_encounters
WHERE closeness_rank <= pair_limit
QUALIFY row_number() OVER (PARTITION BY search ORDER BY preference) = 1
