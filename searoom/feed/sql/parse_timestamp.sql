-- Each message's time text beside the time that it names.
SELECT file_day, mmsi, ts_text, ts FROM timed_messages
