-- Items departing on a local date inside the 91-date look-back.
SELECT DISTINCT shipping_item_id, CAST(timestamp_outfordelivery + INTERVAL 9 HOUR AS DATE) AS local_date
FROM item_timetable
WHERE CAST(timestamp_outfordelivery + INTERVAL 9 HOUR AS DATE) BETWEEN DATE '2024-03-05' AND DATE '2024-06-03'
