-- Items whose local completion clock passes the training or availability window.
SELECT * FROM (
    SELECT DISTINCT shipping_item_id,
           (CAST(timestamp_delivery_complete + INTERVAL 9 HOUR AS TIME) BETWEEN TIME '17:00:00' AND TIME '23:59:59'
            OR CAST(timestamp_delivery_complete + INTERVAL 9 HOUR AS TIME) < TIME '03:00:00') AS training,
           CAST(timestamp_delivery_complete + INTERVAL 9 HOUR AS TIME) BETWEEN TIME '17:00:00' AND TIME '23:59:59' AS availability
    FROM item_timetable WHERE timestamp_delivery_complete IS NOT NULL
) WHERE training OR availability
