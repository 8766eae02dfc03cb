-- uses: daily_roster
-- Distinct roster areas with a BLUE courier today.
SELECT DISTINCT area FROM daily_roster WHERE type = 'BLUE' AND area IS NOT NULL
