-- The readings that have a hub and a plausible instant, repeats included.
-- uses: ranked_readings
SELECT * FROM ranked_readings WHERE loc_id IS NOT NULL AND plausible
