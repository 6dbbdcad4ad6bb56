-- Monthly means per genre against the same month a year earlier (DuckDB dialect).
WITH g AS (
    SELECT playlist, CASE WHEN genre IS NULL THEN 'unknown'
                          WHEN regexp_replace(lower(trim(genre)), '\s+', '-', 'g') = 'rnb' THEN 'r&b'
                          ELSE regexp_replace(lower(trim(genre)), '\s+', '-', 'g') END AS genre
    FROM playlist_registry
), tracks AS (
    SELECT coalesce(g.genre, 'unknown') AS genre, CAST(date_trunc('month', date) AS DATE) AS month, feature, uri,
           CASE WHEN min(value) = max(value) THEN min(value) ELSE avg(value) END AS value
    FROM counted_measures LEFT JOIN g USING (playlist) WHERE value IS NOT NULL GROUP BY ALL
), months AS (
    SELECT genre, month, feature, count(*) AS tracks, avg(value) AS mean_value,
           CASE WHEN min(value) = max(value) THEN 0 ELSE var_samp(value) END AS v
    FROM tracks GROUP BY ALL
)
SELECT genre, m.month, feature, m.tracks, p.tracks AS prev_tracks, m.mean_value, p.mean_value AS prev_mean,
       CASE WHEN least(m.tracks, p.tracks) > 1 AND m.v + p.v > 0
            THEN CAST(round(CAST((m.mean_value - p.mean_value) / sqrt(m.v / m.tracks + p.v / p.tracks) AS DECIMAL(38,8)), 3) AS DOUBLE)
       END AS t
FROM months m JOIN months p USING (genre, feature) WHERE p.month = m.month - INTERVAL 1 YEAR
