-- Snapshot rows of registered playlists from landed pages, with the playlist URI
-- (DuckDB dialect).
WITH ranked AS (
    SELECT p.*, row_number() OVER (
        PARTITION BY playlist_uri, snapshot_date, page_offset
        ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM playlist_pages p
), kept AS (
    SELECT k.*, r.playlist FROM ranked k JOIN playlist_registry r USING (playlist_uri) WHERE rn = 1
), idx AS (
    SELECT playlist, playlist_uri, snapshot_date, page_offset, items, unnest(range(len(items))) AS i FROM kept
), items AS (
    SELECT playlist, playlist_uri, snapshot_date, CAST(page_offset + i AS INTEGER) AS pos, items[i + 1] AS item FROM idx
)
SELECT playlist, playlist_uri, snapshot_date, pos,
       item.track.uri AS uri,
       TRY_CAST(split_part(item.added_at, 'T', 1) AS DATE) AS date_added,
       item.track.album.artists[1].name AS main_artist,
       item.track.name AS track_name,
       item.track.popularity AS popularity
FROM items
WHERE item.track IS NOT NULL AND item.track.uri IS NOT NULL
  AND item.track.album.artists[1].name IS NOT NULL
