-- Delivered and failed parcels per area and local departure date over all history.
SELECT CAST(t.timestamp_outfordelivery + INTERVAL 9 HOUR AS DATE) AS date,
       regexp_replace(s.code, '[0-9]', '', 'g') AS area,
       CAST(count(*) AS BIGINT) AS items,
       CAST(count(*) FILTER (WHERE t.timestamp_delivery_complete IS NOT NULL AND t.timestamp_delivery_incomplete IS NULL) AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE t.timestamp_delivery_incomplete IS NOT NULL) AS BIGINT) AS failed
FROM shipping_item i
JOIN location_sector s ON i.designated_sector_id = s.id
JOIN (SELECT DISTINCT * FROM item_timetable) t ON i.id = t.shipping_item_id
WHERE t.timestamp_outfordelivery IS NOT NULL
  AND s.allowed = 1 AND s.code IS NOT NULL AND s.code <> '취소'
GROUP BY 1, 2
