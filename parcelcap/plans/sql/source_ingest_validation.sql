-- Failing rows of each key and format check per source table, with the rows read.
SELECT table_name, check_name, CAST(failing_rows AS BIGINT) AS failing_rows, CAST(rows_read AS BIGINT) AS rows_read FROM (
SELECT 'location_sector' AS table_name, 'null_key' AS check_name, (SELECT count(*) FROM location_sector WHERE id IS NULL) AS failing_rows, (SELECT count(*) FROM location_sector) AS rows_read
UNION ALL
SELECT 'location_sector', 'repeated_key', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM location_sector WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), (SELECT count(*) FROM location_sector)
UNION ALL
SELECT 'location_sector', 'exact_repeat', (SELECT count(*) FROM location_sector) - (SELECT count(*) FROM (SELECT DISTINCT * FROM location_sector)), (SELECT count(*) FROM location_sector)
UNION ALL
SELECT 'shop' AS table_name, 'null_key' AS check_name, (SELECT count(*) FROM shop WHERE id IS NULL) AS failing_rows, (SELECT count(*) FROM shop) AS rows_read
UNION ALL
SELECT 'shop', 'repeated_key', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM shop WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), (SELECT count(*) FROM shop)
UNION ALL
SELECT 'shop', 'exact_repeat', (SELECT count(*) FROM shop) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop)), (SELECT count(*) FROM shop)
UNION ALL
SELECT 'shipping_item' AS table_name, 'null_key' AS check_name, (SELECT count(*) FROM shipping_item WHERE id IS NULL) AS failing_rows, (SELECT count(*) FROM shipping_item) AS rows_read
UNION ALL
SELECT 'shipping_item', 'repeated_key', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM shipping_item WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), (SELECT count(*) FROM shipping_item)
UNION ALL
SELECT 'shipping_item', 'exact_repeat', (SELECT count(*) FROM shipping_item) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shipping_item)), (SELECT count(*) FROM shipping_item)
UNION ALL
SELECT 'shipping_item', 'dangling_ref:shipping_item.designated_sector_id', (SELECT count(*) FROM shipping_item x WHERE x.designated_sector_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM location_sector r WHERE r.id = x.designated_sector_id)), (SELECT count(*) FROM shipping_item)
UNION ALL
SELECT 'shipping_item', 'dangling_ref:shipping_item.order_id', (SELECT count(*) FROM shipping_item x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_order r WHERE r.id = x.order_id)), (SELECT count(*) FROM shipping_item)
UNION ALL
SELECT 'shipping_item', 'dangling_ref:shipping_item.shipping_container_id', (SELECT count(*) FROM shipping_item x WHERE x.shipping_container_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shipping_container r WHERE r.id = x.shipping_container_id)), (SELECT count(*) FROM shipping_item)
UNION ALL
SELECT 'item_timetable' AS table_name, 'null_key' AS check_name, (SELECT count(*) FROM item_timetable WHERE shipping_item_id IS NULL) AS failing_rows, (SELECT count(*) FROM item_timetable) AS rows_read
UNION ALL
SELECT 'item_timetable', 'repeated_key', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM item_timetable WHERE shipping_item_id IS NOT NULL GROUP BY shipping_item_id HAVING count(*) > 1)), (SELECT count(*) FROM item_timetable)
UNION ALL
SELECT 'item_timetable', 'exact_repeat', (SELECT count(*) FROM item_timetable) - (SELECT count(*) FROM (SELECT DISTINCT * FROM item_timetable)), (SELECT count(*) FROM item_timetable)
UNION ALL
SELECT 'shipping_container' AS table_name, 'null_key' AS check_name, (SELECT count(*) FROM shipping_container WHERE id IS NULL) AS failing_rows, (SELECT count(*) FROM shipping_container) AS rows_read
UNION ALL
SELECT 'shipping_container', 'repeated_key', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM shipping_container WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), (SELECT count(*) FROM shipping_container)
UNION ALL
SELECT 'shipping_container', 'exact_repeat', (SELECT count(*) FROM shipping_container) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shipping_container)), (SELECT count(*) FROM shipping_container)
UNION ALL
SELECT 'shop_order' AS table_name, 'null_key' AS check_name, (SELECT count(*) FROM shop_order WHERE id IS NULL) AS failing_rows, (SELECT count(*) FROM shop_order) AS rows_read
UNION ALL
SELECT 'shop_order', 'repeated_key', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM shop_order WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), (SELECT count(*) FROM shop_order)
UNION ALL
SELECT 'shop_order', 'exact_repeat', (SELECT count(*) FROM shop_order) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_order)), (SELECT count(*) FROM shop_order)
UNION ALL
SELECT 'shop_order', 'bad_json:shop_order.metadata', (SELECT count(*) FROM shop_order WHERE metadata IS NOT NULL AND NOT json_valid(metadata)), (SELECT count(*) FROM shop_order)
UNION ALL
SELECT 'shop_order', 'dangling_ref:shop_order.shop_id', (SELECT count(*) FROM shop_order x WHERE x.shop_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop r WHERE r.id = x.shop_id)), (SELECT count(*) FROM shop_order)
UNION ALL
SELECT 'dispatch' AS table_name, 'null_key' AS check_name, (SELECT count(*) FROM dispatch WHERE id IS NULL) AS failing_rows, (SELECT count(*) FROM dispatch) AS rows_read
UNION ALL
SELECT 'dispatch', 'repeated_key', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM dispatch WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), (SELECT count(*) FROM dispatch)
UNION ALL
SELECT 'dispatch', 'exact_repeat', (SELECT count(*) FROM dispatch) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dispatch)), (SELECT count(*) FROM dispatch)
UNION ALL
SELECT 'dispatch', 'bad_json:dispatch.sector_list', (SELECT count(*) FROM dispatch WHERE sector_list IS NOT NULL AND NOT json_valid(sector_list)), (SELECT count(*) FROM dispatch)
UNION ALL
SELECT 'dispatch', 'dangling_ref:dispatch.schedule_id', (SELECT count(*) FROM dispatch x WHERE x.schedule_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dispatch_schedule r WHERE r.id = x.schedule_id)), (SELECT count(*) FROM dispatch)
UNION ALL
SELECT 'dispatch_schedule' AS table_name, 'null_key' AS check_name, (SELECT count(*) FROM dispatch_schedule WHERE id IS NULL) AS failing_rows, (SELECT count(*) FROM dispatch_schedule) AS rows_read
UNION ALL
SELECT 'dispatch_schedule', 'repeated_key', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM dispatch_schedule WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), (SELECT count(*) FROM dispatch_schedule)
UNION ALL
SELECT 'dispatch_schedule', 'exact_repeat', (SELECT count(*) FROM dispatch_schedule) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dispatch_schedule)), (SELECT count(*) FROM dispatch_schedule)
UNION ALL
SELECT 'rider_account' AS table_name, 'null_key' AS check_name, (SELECT count(*) FROM rider_account WHERE id IS NULL) AS failing_rows, (SELECT count(*) FROM rider_account) AS rows_read
UNION ALL
SELECT 'rider_account', 'repeated_key', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM rider_account WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), (SELECT count(*) FROM rider_account)
UNION ALL
SELECT 'rider_account', 'exact_repeat', (SELECT count(*) FROM rider_account) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rider_account)), (SELECT count(*) FROM rider_account)
UNION ALL
SELECT 'rider_profile' AS table_name, 'null_key' AS check_name, (SELECT count(*) FROM rider_profile WHERE user_id IS NULL) AS failing_rows, (SELECT count(*) FROM rider_profile) AS rows_read
UNION ALL
SELECT 'rider_profile', 'repeated_key', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM rider_profile WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)), (SELECT count(*) FROM rider_profile)
UNION ALL
SELECT 'rider_profile', 'exact_repeat', (SELECT count(*) FROM rider_profile) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rider_profile)), (SELECT count(*) FROM rider_profile)
)
