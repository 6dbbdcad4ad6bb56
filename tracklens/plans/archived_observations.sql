-- Records of archived observation files, columns bound by header name
-- (DuckDB dialect). Reads the relation text_lines.
WITH named AS (
    SELECT object_key, line_no, string_split(line, ',') AS f,
           regexp_extract(object_key, '^([0-9]{8})_audiofeatures_([a-z0-9_]+)\.csv$', ['day', 'playlist']) AS label
    FROM text_lines
    WHERE bucket = 'snapshots-features' AND line <> ''
      AND regexp_full_match(object_key, '[0-9]{8}_audiofeatures_[a-z0-9_]+\.csv')
), bound AS (
    SELECT d.object_key, d.label, d.line_no, h.f AS h, d.f
    FROM named d JOIN named h ON h.object_key = d.object_key AND h.line_no = 0
    WHERE d.line_no > 0
), picked AS (
    SELECT label.playlist AS playlist, CAST(strptime(label.day, '%Y%m%d') AS DATE) AS file_date,
           CAST(row_number() OVER (PARTITION BY object_key ORDER BY line_no) - 1 AS INTEGER) AS pos,
           typed.* FROM (
        SELECT *, {'uri': f[list_position(h, 'uri')], 'date': TRY_CAST(f[list_position(h, 'date')] AS DATE),
                   'danceability': TRY_CAST(f[list_position(h, 'danceability')] AS DOUBLE),
                   'energy': TRY_CAST(f[list_position(h, 'energy')] AS DOUBLE),
                   'key': TRY_CAST(f[list_position(h, 'key')] AS INTEGER),
                   'mode': TRY_CAST(f[list_position(h, 'mode')] AS INTEGER),
                   'speechiness': TRY_CAST(f[list_position(h, 'speechiness')] AS DOUBLE),
                   'acousticness': TRY_CAST(f[list_position(h, 'acousticness')] AS DOUBLE),
                   'instrumentalness': TRY_CAST(f[list_position(h, 'instrumentalness')] AS DOUBLE),
                   'liveness': TRY_CAST(f[list_position(h, 'liveness')] AS DOUBLE),
                   'valence': TRY_CAST(f[list_position(h, 'valence')] AS DOUBLE),
                   'tempo': TRY_CAST(f[list_position(h, 'tempo')] AS DOUBLE),
                   'duration_ms': CASE WHEN list_contains(h, 'duration_ms')
                                       THEN TRY_CAST(f[list_position(h, 'duration_ms')] AS DOUBLE)
                                       ELSE TRY_CAST(f[list_position(h, 'duration_seconds')] AS DOUBLE) * 1000 END,
                   'time_signature': TRY_CAST(f[list_position(h, 'time_signature')] AS INTEGER),
                   'popularity': TRY_CAST(f[list_position(h, 'popularity')] AS DOUBLE)} AS typed
        FROM bound)
)
SELECT * FROM picked
