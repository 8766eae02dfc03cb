-- uses: open_item_context
-- Items created in the last 72 hours, not completed, from external shops.
SELECT id FROM open_item_context
WHERE shop_id NOT IN (1, 3)
  AND timestamp_created >= TIMESTAMP '2024-05-31 03:10:00'
  AND timestamp_delivery_complete IS NULL
