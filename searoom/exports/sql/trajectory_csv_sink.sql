-- The lines of the track files.
SELECT mmsi_a, mmsi_b, mmsi, seq, ts, lat, lon, sog FROM encounter_tracks
