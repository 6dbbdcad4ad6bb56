-- Kaplan-Meier estimate per genre of the days a track stays listed (DuckDB dialect).
-- Reads the relation stays.
WITH g AS (
    SELECT playlist, CASE WHEN genre IS NULL THEN 'unknown'
                          WHEN regexp_replace(lower(trim(genre)), '\s+', '-', 'g') = 'rnb' THEN 'r&b'
                          ELSE regexp_replace(lower(trim(genre)), '\s+', '-', 'g') END AS genre
    FROM playlist_registry
), spans AS (
    SELECT coalesce(g.genre, 'unknown') AS genre, coalesce(left_on, last_on) - entered_on AS days, left_on IS NOT NULL AS done
    FROM stays LEFT JOIN g USING (playlist) WHERE known_start
), ends AS (
    SELECT genre, days, count(*) AS ended FROM spans WHERE done GROUP BY ALL
), risks AS (
    SELECT e.genre, e.days, count(*) AS at_risk, any_value(e.ended) AS ended
    FROM ends e JOIN spans s ON s.genre = e.genre AND s.days >= e.days GROUP BY e.genre, e.days
)
SELECT genre, days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY genre ORDER BY days) AS survival
FROM risks
