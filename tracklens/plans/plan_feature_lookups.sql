-- Requests of 100 tracks for listed tracks without features (DuckDB dialect).
WITH wanted AS (
    SELECT s.playlist_uri, s.snapshot_date, s.uri, min(s.pos) AS pos
    FROM snapshot_rows s ANTI JOIN feature_catalog c USING (playlist_uri, snapshot_date, uri) GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY playlist_uri, snapshot_date ORDER BY pos, uri) - 1 AS n FROM wanted
)
SELECT playlist_uri, snapshot_date, CAST(n // 100 AS INTEGER) AS batch_no, CAST(count(*) AS INTEGER) AS tracks,
       list(uri ORDER BY pos, uri) AS uris
FROM numbered GROUP BY ALL
