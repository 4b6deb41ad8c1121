-- The homes in which local time is known.
-- uses: homes, zones
SELECT loc_id, state, zones.tz FROM homes JOIN zones USING (tz)
