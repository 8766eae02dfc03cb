-- uses: dispatch_first_sector_ids
-- Each dispatch joined to its first listed sector.
SELECT d.id, d.first_sector_id AS sector_id, s.code, regexp_replace(s.code, '[0-9_]', '', 'g') AS area
FROM dispatch_first_sector_ids d JOIN location_sector s ON s.id = d.first_sector_id
