-- using raw_reports = load_csv_reports
-- using scoped_pings = timely_pings
SELECT * FROM stream_collision_alerts
