-- using scoped_pings = timely_pings
SELECT mmsi, ts, lat, lon, spike_kind FROM gps_spikes
