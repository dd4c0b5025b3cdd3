-- using requested_searches = wide_searches
SELECT search AS search_mode, * EXCLUDE (search) FROM search_outcomes
