"""DuckDB statements for the snapshot-history jobs.

They read the relations ``snapshot_rows`` and ``snapshots`` (see sql.py).
"""

# Snapshots with the previous and next snapshot date of the same playlist.
LINKS = """
SELECT playlist, snapshot_date,
       lag(snapshot_date) OVER (PARTITION BY playlist ORDER BY snapshot_date) AS prev_date,
       lead(snapshot_date) OVER (PARTITION BY playlist ORDER BY snapshot_date) AS next_date
FROM snapshots
"""

# Track sets: smallest position and its added date per snapshot and track.
SETS = """
SELECT playlist, snapshot_date, uri, min(pos) AS pos, arg_min(date_added, pos) AS date_added
FROM snapshot_rows GROUP BY ALL
"""

# Each snapshot's set matched with the previous snapshot's set.
PAIRS = f"""
WITH links AS ({LINKS}), sets AS ({SETS}),
now AS (
    SELECT s.*, l.prev_date FROM sets s JOIN links l USING (playlist, snapshot_date)
    WHERE l.prev_date IS NOT NULL
), before AS (
    SELECT s.playlist, l.next_date AS snapshot_date, s.snapshot_date AS prev_date, s.uri,
           s.pos AS prev_pos, s.date_added AS prev_date_added
    FROM sets s JOIN links l USING (playlist, snapshot_date) WHERE l.next_date IS NOT NULL
)
SELECT coalesce(n.playlist, b.playlist) AS playlist,
       coalesce(n.snapshot_date, b.snapshot_date) AS snapshot_date,
       coalesce(n.prev_date, b.prev_date) AS prev_date,
       coalesce(n.uri, b.uri) AS uri,
       n.uri IS NOT NULL AS in_now, b.uri IS NOT NULL AS in_prev,
       n.pos, b.prev_pos, n.date_added, b.prev_date_added
FROM now n FULL JOIN before b
  ON n.playlist = b.playlist AND n.snapshot_date = b.snapshot_date AND n.uri = b.uri
"""

PLAYLIST_CHURN = f"""
WITH links AS ({LINKS}), pairs AS ({PAIRS})
SELECT l.playlist, l.snapshot_date, l.prev_date,
       count(p.uri) FILTER (WHERE p.in_now AND NOT p.in_prev) AS added,
       count(p.uri) FILTER (WHERE p.in_prev AND NOT p.in_now) AS removed,
       count(p.uri) FILTER (WHERE p.in_now AND p.in_prev) AS kept
FROM links l LEFT JOIN pairs p USING (playlist, snapshot_date)
WHERE l.prev_date IS NOT NULL
GROUP BY ALL
"""

PLAYLIST_CHANGES = f"""
WITH pairs AS ({PAIRS})
SELECT playlist, snapshot_date, prev_date, uri,
       CASE WHEN in_now THEN 'added' ELSE 'removed' END AS change,
       CASE WHEN in_now THEN pos ELSE prev_pos END AS pos
FROM pairs WHERE in_now <> in_prev
"""

RANK_MOVEMENT = f"""
WITH sets AS ({SETS}), pairs AS ({PAIRS})
SELECT s.playlist, s.snapshot_date, s.uri, s.pos, p.prev_pos, p.prev_pos - s.pos AS moved
FROM sets s LEFT JOIN pairs p
  ON p.playlist = s.playlist AND p.snapshot_date = s.snapshot_date AND p.uri = s.uri
 AND p.in_now AND p.in_prev
"""

DATE_ADDED_RESETS = f"""
WITH pairs AS ({PAIRS})
SELECT playlist, snapshot_date, uri, prev_date, prev_date_added, date_added
FROM pairs WHERE in_now AND in_prev AND date_added IS DISTINCT FROM prev_date_added
"""

SNAPSHOT_SIZE_SERIES = """
SELECT playlist, snapshot_date, entries, quarantined,
       lag(entries) OVER (PARTITION BY playlist ORDER BY snapshot_date) AS prev_entries,
       entries - lag(entries) OVER (PARTITION BY playlist ORDER BY snapshot_date) AS change
FROM snapshots
"""

TRACK_TENURE = """
SELECT playlist, uri, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(DISTINCT snapshot_date) AS snapshots, min(pos) AS best_pos
FROM snapshot_rows GROUP BY ALL
"""

TOP_TRACKS_BY_PRESENCE = """
WITH p AS (
    SELECT uri, count(DISTINCT (playlist, snapshot_date)) AS presence FROM snapshot_rows GROUP BY uri
)
SELECT CAST(row_number() OVER (ORDER BY presence DESC, uri) AS INTEGER) AS rank, uri, presence
FROM p ORDER BY presence DESC, uri LIMIT 10
"""

ARTIST_SHARE_BY_DATE = """
SELECT playlist, snapshot_date, main_artist, count(*) AS entries,
       count(*) / sum(count(*)) OVER (PARTITION BY playlist, snapshot_date) AS share
FROM snapshot_rows GROUP BY playlist, snapshot_date, main_artist
"""

POPULARITY_HISTOGRAM = """
SELECT snapshot_date,
       CAST(CASE WHEN popularity = 100 THEN 9 ELSE floor(popularity / 10) END AS INTEGER) AS bucket,
       count(*) AS entries
FROM snapshot_rows GROUP BY ALL
"""

NEW_TRACKS_PER_DATE = """
WITH d AS (SELECT DISTINCT snapshot_date, uri FROM snapshot_rows),
f AS (SELECT uri, min(snapshot_date) AS debut FROM d GROUP BY uri)
SELECT snapshot_date, count(*) AS listed, count(*) FILTER (WHERE snapshot_date = debut) AS debuts
FROM d JOIN f USING (uri) GROUP BY snapshot_date
"""

TITLE_MULTIPLE_URIS = """
SELECT main_artist, track_name, count(DISTINCT uri) AS uris, min(snapshot_date) AS first_seen
FROM snapshot_rows GROUP BY ALL HAVING count(DISTINCT uri) >= 2
"""

ARTIST_TENURE = """
SELECT main_artist, count(DISTINCT uri) AS tracks,
       count(DISTINCT (playlist, snapshot_date)) AS snapshots,
       count(DISTINCT playlist) AS playlists,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
FROM snapshot_rows GROUP BY ALL
"""

POPULARITY_LEADERS_BY_DATE = """
WITH t AS (
    SELECT snapshot_date, uri, max(popularity) AS popularity, count(DISTINCT playlist) AS playlists
    FROM snapshot_rows WHERE popularity IS NOT NULL GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY popularity DESC, uri) AS rank FROM t
)
SELECT snapshot_date, CAST(rank AS INTEGER) AS rank, uri, popularity, playlists FROM r WHERE rank <= 5
"""

MISSING_SNAPSHOT_DATES = """
WITH spans AS (
    SELECT playlist, min(snapshot_date) AS first, max(snapshot_date) AS last FROM snapshots GROUP BY playlist
), runs AS (SELECT DISTINCT snapshot_date FROM snapshots)
SELECT s.playlist, r.snapshot_date AS missing_date
FROM spans s JOIN runs r ON r.snapshot_date > s.first AND r.snapshot_date < s.last
WHERE NOT EXISTS (
    SELECT 1 FROM snapshots x WHERE x.playlist = s.playlist AND x.snapshot_date = r.snapshot_date)
"""

STATEMENTS = {
    "playlist_churn": PLAYLIST_CHURN,
    "playlist_changes": PLAYLIST_CHANGES,
    "rank_movement": RANK_MOVEMENT,
    "date_added_resets": DATE_ADDED_RESETS,
    "snapshot_size_series": SNAPSHOT_SIZE_SERIES,
    "track_tenure": TRACK_TENURE,
    "top_tracks_by_presence": TOP_TRACKS_BY_PRESENCE,
    "artist_share_by_date": ARTIST_SHARE_BY_DATE,
    "popularity_histogram": POPULARITY_HISTOGRAM,
    "new_tracks_per_date": NEW_TRACKS_PER_DATE,
    "title_multiple_uris": TITLE_MULTIPLE_URIS,
    "artist_tenure": ARTIST_TENURE,
    "popularity_leaders_by_date": POPULARITY_LEADERS_BY_DATE,
    "missing_snapshot_dates": MISSING_SNAPSHOT_DATES,
}
