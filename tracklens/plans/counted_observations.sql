-- Archived observations up to a playlist's first landed date and all landed
-- ones, durations in milliseconds (DuckDB dialect).
-- Reads the relations archived_observations and observations.
WITH starts AS (
    SELECT playlist, min(date) AS start FROM observations GROUP BY playlist
), counted AS (
    SELECT a.* EXCLUDE (file_date, pos) FROM archived_observations a LEFT JOIN starts s USING (playlist)
    WHERE a.date IS NOT NULL AND (s.start IS NULL OR a.date < s.start)
    UNION ALL BY NAME
    SELECT * EXCLUDE (pos, enriched_on) FROM observations
), seconds AS (
    SELECT playlist, date FROM counted GROUP BY ALL
    HAVING quantile_disc(duration_ms, 0.5) * 100 < (SELECT quantile_disc(duration_ms, 0.5) FROM counted)
)
SELECT c.* REPLACE (c.duration_ms * CASE WHEN s.date IS NULL THEN 1 ELSE 1000 END AS duration_ms)
FROM counted c LEFT JOIN seconds s USING (playlist, date)
