-- Rounded per-date statistics of the 13 measures (DuckDB dialect).
-- Reads the relation observations.
WITH casted AS (
    SELECT date,
           CAST(danceability AS DOUBLE) AS danceability, CAST(energy AS DOUBLE) AS energy,
           CAST(key AS DOUBLE) AS key, CAST(mode AS DOUBLE) AS mode,
           CAST(speechiness AS DOUBLE) AS speechiness, CAST(acousticness AS DOUBLE) AS acousticness,
           CAST(instrumentalness AS DOUBLE) AS instrumentalness, CAST(liveness AS DOUBLE) AS liveness,
           CAST(valence AS DOUBLE) AS valence, CAST(tempo AS DOUBLE) AS tempo,
           CAST(duration_ms AS DOUBLE) AS duration_ms, CAST(time_signature AS DOUBLE) AS time_signature,
           CAST(popularity AS DOUBLE) AS popularity
    FROM observations
), long AS (
    FROM casted UNPIVOT INCLUDE NULLS (value FOR feature IN (
        danceability, energy, key, mode, speechiness, acousticness, instrumentalness,
        liveness, valence, tempo, duration_ms, time_signature, popularity))
)
SELECT date, feature,
       CAST(round(CAST(min(value) AS DECIMAL(38,8)), 3) AS DOUBLE) AS min_value,
       CAST(round(CAST(max(value) AS DECIMAL(38,8)), 3) AS DOUBLE) AS max_value,
       CAST(round(CAST(stddev_samp(value) AS DECIMAL(38,8)), 3) AS DOUBLE) AS stddev_value,
       CAST(round(CAST(avg(value) AS DECIMAL(38,8)), 3) AS DOUBLE) AS mean_value
FROM long
GROUP BY date, feature
