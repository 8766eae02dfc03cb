-- Items with sector, container and timetable row.
SELECT i.id, i.uuid, i.tracking_number, s.code, s.allowed, c.user_id, c.container_class,
       t.timestamp_created, t.timestamp_boxassigned, t.timestamp_outfordelivery,
       t.timestamp_delivery_complete, t.timestamp_delivery_incomplete
FROM shipping_item i
JOIN location_sector s ON i.designated_sector_id = s.id
JOIN shipping_container c ON i.shipping_container_id = c.id
JOIN (SELECT DISTINCT * FROM item_timetable) t ON i.id = t.shipping_item_id
