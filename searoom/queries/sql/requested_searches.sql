-- The searches to run, with any settings that differ from the defaults.
SELECT 0 AS search, 0 AS scope
