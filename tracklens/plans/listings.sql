-- Tracks of every counted snapshot, archived before a playlist's first landed
-- one; a null uri stands for the snapshot itself (DuckDB dialect).
-- Reads the relations snapshots and snapshot_rows.
WITH files AS (
    SELECT regexp_extract(object_key, '^[0-9]{8}_playlist_([a-z0-9_]+)\.csv$', 1) AS playlist,
           CAST(try_strptime(object_key[1:8], '%Y%m%d') AS DATE) AS snapshot_date,
           -- Quoted fields may hold line breaks; the uri, which comes first, is not quoted.
           regexp_split_to_array(regexp_replace(body, '"[^"]*"', '', 'g'), '\r?\n')[2:] AS lines
    FROM stored_objects WHERE bucket = 'snapshots-playlist'
), archived AS (
    SELECT playlist, snapshot_date, split_part(unnest(list_filter(lines, lambda line: line <> '')), ',', 1) AS uri FROM files
    UNION ALL SELECT playlist, snapshot_date, NULL FROM files
), starts AS (
    SELECT playlist, min(snapshot_date) AS start FROM snapshots GROUP BY playlist
)
SELECT DISTINCT a.playlist, a.snapshot_date, a.uri FROM archived a LEFT JOIN starts s USING (playlist)
WHERE a.playlist <> '' AND a.snapshot_date IS NOT NULL AND (s.start IS NULL OR a.snapshot_date < s.start)
UNION SELECT playlist, snapshot_date, NULL FROM snapshots
UNION SELECT playlist, snapshot_date, uri FROM snapshot_rows
