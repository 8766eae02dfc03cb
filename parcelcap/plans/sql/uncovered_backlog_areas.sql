-- uses: backlog_volume, blue_covered_areas
-- Backlog volumes of areas without a BLUE courier today.
SELECT * FROM backlog_volume WHERE area NOT IN (SELECT area FROM blue_covered_areas)
