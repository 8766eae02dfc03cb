-- Requested delivery day of each order as text.
SELECT id, CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.delivery_date') END AS delivery_date
FROM shop_order
