-- Area of each sector code under the common and the roster rule.
SELECT id, code, regexp_replace(code, '[0-9]', '', 'g') AS area, regexp_replace(code, '[0-9_]', '', 'g') AS roster_area
FROM location_sector
