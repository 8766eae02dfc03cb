-- uses: backlog_volume
-- The stream's counts after the whole timetable has arrived.
SELECT * FROM backlog_volume
