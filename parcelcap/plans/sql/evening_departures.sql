-- Items whose local departure clock falls in the training or availability window.
SELECT * FROM (
    SELECT DISTINCT shipping_item_id,
           CAST(timestamp_outfordelivery + INTERVAL 9 HOUR AS TIME) BETWEEN TIME '17:00:00' AND TIME '20:00:00' AS training,
           CAST(timestamp_outfordelivery + INTERVAL 9 HOUR AS TIME) BETWEEN TIME '17:00:00' AND TIME '21:00:00' AS availability
    FROM item_timetable WHERE timestamp_outfordelivery IS NOT NULL
) WHERE training OR availability
