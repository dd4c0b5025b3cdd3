SELECT profile_id AS search, 0 AS scope, * FROM run_profiles
