-- One row per snapshot of a registered playlist with its entry counts
-- (DuckDB dialect).
WITH ranked AS (
    SELECT p.*, row_number() OVER (
        PARTITION BY playlist_uri, snapshot_date, page_offset
        ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM playlist_pages p
), kept AS (
    SELECT k.*, r.playlist FROM ranked k JOIN playlist_registry r USING (playlist_uri) WHERE rn = 1
), items AS (
    SELECT playlist, playlist_uri, snapshot_date, unnest(items) AS item FROM kept
), counted AS (
    SELECT playlist, playlist_uri, snapshot_date,
           count(*) FILTER (WHERE item.track IS NOT NULL AND item.track.uri IS NOT NULL
                             AND item.track.album.artists[1].name IS NOT NULL) AS entries,
           count(*) FILTER (WHERE NOT (item.track IS NOT NULL AND item.track.uri IS NOT NULL
                             AND item.track.album.artists[1].name IS NOT NULL)) AS quarantined
    FROM items GROUP BY ALL
)
SELECT DISTINCT k.playlist, k.playlist_uri, k.snapshot_date,
       coalesce(c.entries, 0) AS entries, coalesce(c.quarantined, 0) AS quarantined
FROM kept k LEFT JOIN counted c USING (playlist, playlist_uri, snapshot_date)
