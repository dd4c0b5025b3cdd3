SELECT * FROM ais_reports
