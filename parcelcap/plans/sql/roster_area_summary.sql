-- uses: daily_roster
-- Roster dispatches per area and courier class.
SELECT area, type, CAST(count(*) AS BIGINT) AS dispatches,
       CAST(count(*) FILTER (WHERE dispatch_status = 'CONFIRMED') AS BIGINT) AS confirmed
FROM daily_roster GROUP BY area, type
