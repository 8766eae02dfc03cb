-- Local dates, weekdays and clock seconds of each item's lifecycle.
WITH t AS (
    SELECT DISTINCT shipping_item_id,
           timestamp_outfordelivery + INTERVAL 9 HOUR AS dep,
           timestamp_boxassigned + INTERVAL 9 HOUR AS box,
           timestamp_delivery_complete + INTERVAL 9 HOUR AS done,
           timestamp_outfordelivery, timestamp_delivery_complete
    FROM item_timetable
)
SELECT shipping_item_id, dep AS local_departure, CAST(dep AS DATE) AS departure_date,
       lower(dayname(dep)) AS departure_day,
       CAST(hour(dep) * 3600 + minute(dep) * 60 + second(dep) AS BIGINT) AS departure_clock,
       lower(dayname(box)) AS box_day,
       CAST(hour(done) * 3600 + minute(done) * 60 + second(done) AS BIGINT) AS completion_clock,
       CAST(date_sub('second', timestamp_outfordelivery, timestamp_delivery_complete) AS BIGINT) AS delivery_seconds
FROM t
