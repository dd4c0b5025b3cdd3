SELECT DISTINCT tip_id AS search, 0 AS scope FROM encounter_tips
