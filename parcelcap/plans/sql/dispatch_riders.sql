-- Dispatches through schedule, account and profile.
SELECT d.id, d.requested_date, d.dispatch_status, d.sector_list, s.bunny_color, s.rider_id, p.fullname
FROM dispatch d
JOIN dispatch_schedule s ON d.schedule_id = s.id
JOIN rider_account a ON s.rider_id = a.id
JOIN rider_profile p ON p.user_id = a.id
