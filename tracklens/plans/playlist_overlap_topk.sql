-- The five playlists that share the most tracks with each one (DuckDB dialect).
WITH sets AS (
    SELECT DISTINCT snapshot_date, playlist, uri FROM snapshot_rows
), sizes AS (
    SELECT snapshot_date, playlist, count(*) AS n FROM sets GROUP BY ALL
), pairs AS (
    SELECT a.snapshot_date, a.playlist, b.playlist AS other, count(*) AS shared
    FROM sets a JOIN sets b ON a.snapshot_date = b.snapshot_date AND a.uri = b.uri AND a.playlist <> b.playlist GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, playlist ORDER BY shared DESC, other) AS rank FROM pairs
)
SELECT r.snapshot_date, r.playlist, CAST(r.rank AS INTEGER) AS rank, r.other, r.shared,
       r.shared / (a.n + b.n - r.shared) AS jaccard
FROM ranked r JOIN sizes a USING (snapshot_date, playlist)
JOIN sizes b ON b.snapshot_date = r.snapshot_date AND b.playlist = r.other WHERE rank <= 5
