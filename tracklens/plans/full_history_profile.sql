-- Per-date statistics over archived and landed observations (DuckDB dialect).
SELECT date, feature, count(DISTINCT playlist) AS playlists, count(value) AS n,
       CAST(round(CAST(min(value) AS DECIMAL(38,8)), 3) AS DOUBLE) AS min_value,
       CAST(round(CAST(max(value) AS DECIMAL(38,8)), 3) AS DOUBLE) AS max_value,
       CAST(round(CAST(stddev_samp(value) AS DECIMAL(38,8)), 3) AS DOUBLE) AS stddev_value,
       CAST(round(CAST(avg(value) AS DECIMAL(38,8)), 3) AS DOUBLE) AS mean_value
FROM counted_measures GROUP BY date, feature
