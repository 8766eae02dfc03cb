-- uses: open_item_context
-- Parcels still to deliver with area and the run's weekday.
SELECT uuid, regexp_replace(code, '[0-9]', '', 'g') AS area, 'monday' AS day
FROM open_item_context
WHERE shop_id NOT IN (1, 3)
  AND timestamp_created >= TIMESTAMP '2024-05-31 03:10:00'
  AND timestamp_delivery_complete IS NULL
  AND (CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.delivery_date') END) IS DISTINCT FROM '20240604'
