-- Items with order metadata, shop, sector code and timetable times.
SELECT i.id, i.uuid, o.shop_id, o.metadata, s.code, t.timestamp_created, t.timestamp_delivery_complete
FROM shipping_item i
JOIN shop_order o ON i.order_id = o.id
JOIN shop sh ON o.shop_id = sh.id
JOIN (SELECT DISTINCT * FROM item_timetable) t ON t.shipping_item_id = i.id
LEFT JOIN location_sector s ON i.designated_sector_id = s.id
