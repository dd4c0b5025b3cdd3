SELECT area_id AS search, area_id AS scope FROM watch_areas
