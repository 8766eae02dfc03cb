-- uses: open_backlog
-- Open parcels per area and weekday.
SELECT area, day, CAST(count(uuid) AS BIGINT) AS deliveries
FROM open_backlog WHERE area IS NOT NULL AND day IS NOT NULL GROUP BY area, day
