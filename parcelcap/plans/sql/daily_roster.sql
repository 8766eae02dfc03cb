-- Today's active dispatches with class, first sector, rider and roster area.
SELECT d.requested_date AS date, s.bunny_color AS type, ls.code, d.dispatch_status, p.fullname,
       regexp_replace(ls.code, '[0-9_]', '', 'g') AS area
FROM dispatch d
JOIN dispatch_schedule s ON d.schedule_id = s.id
JOIN rider_account a ON s.rider_id = a.id
JOIN rider_profile p ON p.user_id = a.id
JOIN location_sector ls
  ON ls.id = TRY_CAST(CASE WHEN json_valid(d.sector_list) THEN json_extract_string(d.sector_list, '$[0]') END AS BIGINT)
WHERE d.schedule_id IS NOT NULL
  AND d.requested_date = DATE '2024-06-03'
  AND d.dispatch_status IN ('SUBMITTED', 'CONFIRMED', 'UNDISPATCHED', 'REFUSED', 'PENDING')
  AND s.bunny_color IS NOT NULL AND s.bunny_color <> 'OFFROAD'
