-- using requested_searches = profile_searches
SELECT profile_id, profile_name, o.* EXCLUDE (search)
FROM run_profiles JOIN search_outcomes o ON search = profile_id
