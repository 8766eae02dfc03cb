-- Items delivered without a failure mark.
SELECT DISTINCT shipping_item_id FROM item_timetable
WHERE timestamp_outfordelivery IS NOT NULL AND timestamp_delivery_complete IS NOT NULL
  AND timestamp_delivery_incomplete IS NULL
