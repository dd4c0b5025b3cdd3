-- using scoped_pings = timely_pings
SELECT * FROM encounter_tiers WHERE tier <> 'rejected'
