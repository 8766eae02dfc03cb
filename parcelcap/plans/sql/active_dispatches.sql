-- Today's dispatches with an active status and a counted courier class.
SELECT d.id, d.schedule_id, d.dispatch_status, s.bunny_color
FROM dispatch d JOIN dispatch_schedule s ON d.schedule_id = s.id
WHERE d.requested_date = DATE '2024-06-03'
  AND d.dispatch_status IN ('SUBMITTED', 'CONFIRMED', 'UNDISPATCHED', 'REFUSED', 'PENDING')
  AND s.bunny_color IS NOT NULL AND s.bunny_color <> 'OFFROAD'
