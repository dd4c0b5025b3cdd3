-- using raw_reports = load_csv_reports
SELECT * FROM staged_run_with_restart
