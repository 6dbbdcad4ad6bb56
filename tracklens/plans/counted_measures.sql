-- The counted observations with one row per measure (DuckDB dialect).
-- Reads the relation counted_observations.
SELECT * FROM (
    SELECT playlist, date, uri, danceability, energy, CAST(key AS DOUBLE) AS key, CAST(mode AS DOUBLE) AS mode,
           speechiness, acousticness, instrumentalness, liveness, valence, tempo, duration_ms,
           CAST(time_signature AS DOUBLE) AS time_signature, popularity
    FROM counted_observations
) UNPIVOT INCLUDE NULLS (value FOR feature IN (
    danceability, energy, key, mode, speechiness, acousticness, instrumentalness,
    liveness, valence, tempo, duration_ms, time_signature, popularity))
