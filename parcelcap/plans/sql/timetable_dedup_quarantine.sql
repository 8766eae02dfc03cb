-- One timetable row per item (rows sharing an item id are copies).
SELECT DISTINCT * FROM item_timetable
