-- Sectors that may receive deliveries.
SELECT id, code FROM location_sector WHERE allowed = 1 AND code IS NOT NULL AND code <> '취소'
