-- The cost rows of a run over the default days.
-- uses: cost_candidates
SELECT * EXCLUDE (dt, year)
FROM cost_candidates
WHERE dt BETWEEN DATE '2019-12-21' AND DATE '2019-12-22' AND year = 2019
