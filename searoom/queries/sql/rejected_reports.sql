SELECT
    file_day, received.mmsi, received."timestamp", received.latitude, received.longitude,
    received.sog, type_of_mobile, navigational_status, reason, all_reasons
FROM checked_reports
WHERE reason IS NOT NULL
