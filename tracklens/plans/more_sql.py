"""DuckDB statements for the analytics, audit, archive and storage jobs.

Each entry maps a job to the relations it reads and its statement; an
entry whose statement is another job's name returns that job's rows (the
storage and streaming jobs end with exactly the rows of a batch job).
"""

MEASURE_LIST = (
    "danceability, energy, key, mode, speechiness, acousticness, instrumentalness, "
    "liveness, valence, tempo, duration_ms, time_signature, popularity"
)

# Observations in long form: one row per observation and measure.
MEASURE_LONG = f"""
SELECT * FROM (
    SELECT playlist, date, pos, uri,
           CAST(danceability AS DOUBLE) AS danceability, CAST(energy AS DOUBLE) AS energy,
           CAST(key AS DOUBLE) AS key, CAST(mode AS DOUBLE) AS mode,
           CAST(speechiness AS DOUBLE) AS speechiness, CAST(acousticness AS DOUBLE) AS acousticness,
           CAST(instrumentalness AS DOUBLE) AS instrumentalness, CAST(liveness AS DOUBLE) AS liveness,
           CAST(valence AS DOUBLE) AS valence, CAST(tempo AS DOUBLE) AS tempo,
           CAST(duration_ms AS DOUBLE) AS duration_ms, CAST(time_signature AS DOUBLE) AS time_signature,
           CAST(popularity AS DOUBLE) AS popularity
    FROM observations
) UNPIVOT INCLUDE NULLS (value FOR feature IN ({MEASURE_LIST}))
"""

DERIVED = {"measure_long": MEASURE_LONG}

DURATION_SECONDS = """
SELECT playlist, date, pos, duration_ms, duration_ms / 1000.0 AS duration_seconds FROM observations
"""

UNPIVOT_MEASURES = """
SELECT playlist, date, pos, feature, value FROM measure_long
"""

ENRICH_WITH_RUN_DATE = """
SELECT s.playlist, s.snapshot_date, s.pos, s.uri, c.lookup_date AS date,
       CAST(s.popularity AS DOUBLE) AS popularity, c.energy, c.tempo
FROM snapshot_rows s JOIN feature_catalog c
  ON c.playlist_uri = s.playlist_uri AND c.snapshot_date = s.snapshot_date AND c.uri = s.uri
"""

PLAYLIST_FEATURE_PROFILE = """
SELECT playlist, date, feature, count(value) AS n, min(value) AS min_value, max(value) AS max_value,
       stddev_samp(value) AS stddev_value, avg(value) AS mean_value
FROM measure_long GROUP BY playlist, date, feature
"""

GENRE_FEATURE_PROFILE = """
WITH g AS (
    SELECT playlist,
           CASE WHEN genre IS NULL THEN 'unknown'
                WHEN regexp_replace(lower(trim(genre)), '\\s+', '-', 'g') = 'rnb' THEN 'r&b'
                ELSE regexp_replace(lower(trim(genre)), '\\s+', '-', 'g') END AS genre
    FROM playlist_registry
)
SELECT coalesce(g.genre, 'unknown') AS genre, m.date, m.feature, count(m.value) AS n,
       avg(m.value) AS mean_value, stddev_samp(m.value) AS stddev_value
FROM measure_long m LEFT JOIN g USING (playlist)
GROUP BY ALL
"""

MARKET_FEATURE_PROFILE = """
SELECT coalesce(r.market, 'unknown') AS market, m.date, m.feature, count(m.value) AS n,
       avg(m.value) AS mean_value, stddev_samp(m.value) AS stddev_value
FROM measure_long m LEFT JOIN playlist_registry r USING (playlist)
GROUP BY ALL
"""

WEEKLY_FEATURE_PROFILE = """
WITH w AS (SELECT CAST(date_trunc('week', date) AS DATE) AS week, * FROM measure_long)
SELECT week, feature, count(DISTINCT date) AS runs, count(value) AS n, min(value) AS min_value,
       max(value) AS max_value, stddev_samp(value) AS stddev_value, avg(value) AS mean_value
FROM w GROUP BY week, feature
"""

PLAYLIST_MEANS = """
SELECT playlist, date, feature, avg(value) AS mean_value FROM measure_long GROUP BY playlist, date, feature
"""

FEATURE_CHANGE_BETWEEN_SNAPSHOTS = f"""
WITH m AS ({PLAYLIST_MEANS})
SELECT playlist, date, feature, mean_value,
       lag(date) OVER w AS prev_date, lag(mean_value) OVER w AS prev_mean,
       mean_value - lag(mean_value) OVER w AS delta
FROM m WINDOW w AS (PARTITION BY playlist, feature ORDER BY date)
"""

FEATURE_MOVING_AVERAGE = """
WITH d AS (SELECT date, feature, avg(value) AS daily_mean FROM measure_long GROUP BY date, feature)
SELECT date, feature, daily_mean,
       avg(daily_mean) OVER w AS moving_avg,
       CAST(count(daily_mean) OVER w AS INTEGER) AS window_dates
FROM d WINDOW w AS (PARTITION BY feature ORDER BY date RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)
"""

FEATURE_TREND = f"""
WITH m AS ({PLAYLIST_MEANS}),
p AS (SELECT playlist, feature, CAST(date - DATE '2024-01-01' AS DOUBLE) AS x, mean_value AS y FROM m WHERE mean_value IS NOT NULL)
SELECT playlist, feature, count(*) AS n_dates,
       CASE WHEN var_pop(x) = 0 THEN NULL ELSE covar_pop(y, x) / var_pop(x) END AS slope_per_day,
       CASE WHEN var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL
            ELSE covar_pop(y, x) * covar_pop(y, x) / (var_pop(x) * var_pop(y)) END AS r2
FROM p GROUP BY playlist, feature
"""

FEATURE_OUTLIERS = """
WITH v AS (SELECT * FROM measure_long WHERE value IS NOT NULL),
s AS (SELECT date, feature, avg(value) AS mean, stddev_samp(value) AS sd FROM v GROUP BY date, feature)
SELECT v.playlist, v.date, v.pos, v.feature, v.value, (v.value - s.mean) / s.sd AS z
FROM v JOIN s USING (date, feature)
WHERE s.sd IS NOT NULL AND s.sd > 0 AND abs(v.value - s.mean) > 3 * s.sd
"""

UNENRICHED_SNAPSHOTS = """
WITH sizes AS (
    SELECT playlist, playlist_uri, snapshot_date, count(*) AS entries FROM snapshot_rows GROUP BY ALL
), enriched AS (SELECT DISTINCT playlist, date AS snapshot_date FROM observations),
looked AS (SELECT DISTINCT playlist_uri, snapshot_date FROM feature_responses)
SELECT s.playlist, s.snapshot_date, s.entries, l.playlist_uri IS NOT NULL AS has_lookup
FROM sizes s
LEFT JOIN looked l ON l.playlist_uri = s.playlist_uri AND l.snapshot_date = s.snapshot_date
WHERE NOT EXISTS (SELECT 1 FROM enriched e WHERE e.playlist = s.playlist AND e.snapshot_date = s.snapshot_date)
"""

CATALOG_CONFLICTS = """
SELECT playlist_uri, snapshot_date, uri,
       count(DISTINCT {'d': danceability, 'e': energy, 'k': key, 'm': mode, 's': speechiness,
                       'a': acousticness, 'i': instrumentalness, 'l': liveness, 'v': valence,
                       't': tempo, 'u': duration_ms, 'g': time_signature}) AS versions,
       count(DISTINCT request_id) AS requests
FROM lookup_records GROUP BY ALL HAVING versions > 1
"""

ENRICHMENT_LAG = """
WITH r AS (SELECT DISTINCT request_id, playlist_uri, snapshot_date, requested_at FROM feature_responses)
SELECT CAST(CAST(requested_at AS DATE) - snapshot_date AS INTEGER) AS lag_days, count(*) AS requests,
       count(DISTINCT (playlist_uri, snapshot_date)) AS snapshots
FROM r GROUP BY 1
"""

DURATION_ANOMALIES = """
WITH per_day AS (
    SELECT lookup_date, count(duration_ms) AS n, quantile_disc(duration_ms, 0.5) AS date_median
    FROM feature_catalog GROUP BY lookup_date
), overall AS (SELECT quantile_disc(duration_ms, 0.5) AS overall_median FROM feature_catalog)
SELECT lookup_date, n, date_median, overall_median, date_median * 100 < overall_median AS flagged
FROM per_day, overall
"""

REPAIRED_DURATIONS = f"""
WITH a AS ({DURATION_ANOMALIES})
SELECT c.playlist_uri, c.snapshot_date, c.uri, c.duration_ms,
       CASE WHEN coalesce(a.flagged, false) THEN c.duration_ms * 1000 ELSE c.duration_ms END AS duration_ms_fixed,
       coalesce(a.flagged, false) AS repaired
FROM feature_catalog c LEFT JOIN a USING (lookup_date)
"""

ASOF_ENRICHMENT = """
WITH daily AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY uri, lookup_date ORDER BY requested_at DESC, request_id DESC, idx ASC) AS rn
        FROM lookup_records) WHERE rn = 1
)
SELECT s.playlist, s.snapshot_date, s.pos, s.uri, d.lookup_date AS as_of,
       d.danceability, d.energy, d.tempo, d.duration_ms, d.key
FROM snapshot_rows s ASOF LEFT JOIN daily d ON s.uri = d.uri AND s.snapshot_date >= d.lookup_date
"""

TRACK_FEATURE_VERSIONS = """
WITH r AS (
    SELECT *, {'d': danceability, 'e': energy, 'k': key, 'm': mode, 's': speechiness,
               'a': acousticness, 'i': instrumentalness, 'l': liveness, 'v': valence,
               't': tempo, 'u': duration_ms, 'g': time_signature} AS vec
    FROM lookup_records
), marked AS (
    SELECT *, CASE WHEN lag(vec) OVER w IS NULL OR lag(vec) OVER w IS DISTINCT FROM vec THEN 1 ELSE 0 END AS start
    FROM r WINDOW w AS (PARTITION BY uri ORDER BY requested_at, request_id, idx)
), numbered AS (
    SELECT *, CAST(sum(start) OVER (PARTITION BY uri ORDER BY requested_at, request_id, idx
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS version_no
    FROM marked
), versions AS (
    SELECT uri, version_no, CAST(min(requested_at) AS DATE) AS valid_from, count(*) AS lookups,
           arg_min(vec, (requested_at, request_id, idx)) AS vec
    FROM numbered GROUP BY uri, version_no
)
SELECT uri, version_no, valid_from, lead(valid_from) OVER (PARTITION BY uri ORDER BY version_no) AS valid_to,
       lookups, vec.d AS danceability, vec.e AS energy, vec.k AS key, vec.m AS mode, vec.s AS speechiness,
       vec.a AS acousticness, vec.i AS instrumentalness, vec.l AS liveness, vec.v AS valence, vec.t AS tempo,
       vec.u AS duration_ms, vec.g AS time_signature
FROM versions
"""

CURRENT_FEATURE_CATALOG_UPSERT = """
SELECT uri, requested_at AS last_lookup, danceability, energy, key, mode, speechiness, acousticness,
       instrumentalness, liveness, valence, tempo, duration_ms, time_signature
FROM (SELECT *, row_number() OVER (PARTITION BY uri ORDER BY requested_at DESC, request_id DESC, idx ASC) AS rn
      FROM lookup_records) WHERE rn = 1
"""

KEPT_PAGES = """
SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY playlist_uri, snapshot_date, page_offset
                                   ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM playlist_pages p) WHERE rn = 1
"""

PAGE_GAP_AUDIT = f"""
WITH k AS ({KEPT_PAGES}),
s AS (SELECT playlist_uri, snapshot_date, max(total) AS total, max(page_limit) AS step FROM k GROUP BY ALL),
e AS (SELECT playlist_uri, snapshot_date, unnest(range(0, total, step)) AS missing_offset FROM s WHERE total > 0 AND step > 0)
SELECT playlist_uri, snapshot_date, CAST(missing_offset AS INTEGER) AS missing_offset FROM e
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.playlist_uri = e.playlist_uri AND k.snapshot_date = e.snapshot_date
                  AND k.page_offset = e.missing_offset)
"""

REGISTRY_ORPHANS = """
WITH f AS (SELECT playlist_uri, count(DISTINCT fetch_id) AS pages FROM playlist_pages GROUP BY 1)
SELECT playlist_uri, 'unregistered' AS kind, CAST(NULL AS VARCHAR) AS playlist, pages
FROM f WHERE playlist_uri NOT IN (SELECT playlist_uri FROM playlist_registry WHERE playlist_uri IS NOT NULL)
UNION ALL
SELECT playlist_uri, 'never_fetched', playlist, 0 FROM playlist_registry
WHERE playlist_uri NOT IN (SELECT playlist_uri FROM f)
"""

LANDING_DELAY = """
WITH p AS (SELECT DISTINCT ON (fetch_id) fetch_id, snapshot_date, fetched_at FROM playlist_pages),
d AS (SELECT snapshot_date, epoch_us(fetched_at - CAST(snapshot_date AS TIMESTAMP)) / 3.6e9 AS h FROM p)
SELECT snapshot_date, count(*) AS pages, count(*) FILTER (WHERE h >= 24) AS late_pages, max(h) AS max_delay_hours
FROM d GROUP BY 1
"""

REFETCH_DIFFERENCES = """
WITH p AS (SELECT DISTINCT ON (fetch_id) * FROM playlist_pages),
g AS (
    SELECT playlist_uri, snapshot_date, page_offset, count(*) AS fetches,
           arg_min(items, (fetched_at, fetch_id)) AS a, arg_max(items, (fetched_at, fetch_id)) AS b
    FROM p GROUP BY ALL HAVING count(*) >= 2
), z AS (
    SELECT playlist_uri, snapshot_date, page_offset, a, b, unnest(range(least(len(a), len(b)))) AS i FROM g
)
SELECT playlist_uri, snapshot_date, CAST(page_offset + i AS INTEGER) AS pos,
       a[i + 1].track.popularity AS first_popularity, b[i + 1].track.popularity AS last_popularity
FROM z
WHERE a[i + 1] IS NOT NULL AND b[i + 1] IS NOT NULL AND a[i + 1].track.uri = b[i + 1].track.uri
  AND a[i + 1].track.popularity IS DISTINCT FROM b[i + 1].track.popularity
"""

NOTIFICATION_DEDUP = """
SELECT event_id, any_value(event_time) AS event_time, any_value(event_name) AS event_name,
       any_value(bucket) AS bucket, any_value(object_key) AS object_key, any_value(object_size) AS object_size,
       count(*) AS deliveries
FROM object_events GROUP BY event_id
"""

LIVE_OBJECTS = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM object_events),
l AS (SELECT *, row_number() OVER (PARTITION BY bucket, object_key ORDER BY event_time DESC, sequencer DESC, event_id DESC) AS rn FROM e)
SELECT bucket, object_key, event_time AS created_at, object_size FROM l
WHERE rn = 1 AND starts_with(event_name, 'ObjectCreated')
"""

FILTER_EQUALS = """
SELECT playlist_uri FROM playlist_registry WHERE playlist = (SELECT min(playlist) FROM playlist_registry)
"""

FIRST_MATCH = """
SELECT arg_min(playlist_uri, playlist) AS playlist_uri FROM playlist_registry WHERE genre = 'mixed'
"""

FILTER_SUFFIX = """
SELECT bucket, object_key, size FROM stored_objects WHERE ends_with(object_key, '.csv')
"""

DATASET_LABELS = """
WITH m AS (
    SELECT bucket, object_key, regexp_extract(object_key, '^([0-9]{8})_(playlist|audiofeatures)_([a-z0-9_]+)\\.csv$', ['d', 's', 'p']) AS x
    FROM stored_objects
), t AS (SELECT bucket, object_key, x, CAST(TRY_STRPTIME(x.d, '%Y%m%d') AS DATE) AS label_date FROM m WHERE x.d <> '')
SELECT bucket, object_key, label_date, x.s AS dataset, x.p AS playlist FROM t
WHERE label_date IS NOT NULL AND strftime(label_date, '%Y%m%d') = x.d
"""

SCAN_TEXT_LINES = "SELECT * FROM text_lines"

DROP_HEADER_LINES = """
SELECT * FROM text_lines WHERE ends_with(object_key, '.csv') AND line_no > 0 AND line <> ''
"""

FIRST_LAST_FIELD = """
SELECT object_key, line_no, split_part(line, ',', 1) AS uri,
       CASE WHEN regexp_full_match(trim(split_part(line, ',', -1), E' \\t\\r\\n'), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(split_part(line, ',', -1), E' \\t\\r\\n') AS INTEGER) END AS popularity
FROM text_lines
WHERE bucket = 'snapshots-playlist' AND ends_with(object_key, '.csv') AND line_no > 0 AND line <> ''
"""

ARCHIVE_HEADER_CHECK = """
SELECT o.bucket, o.object_key,
       CASE WHEN o.body = '' THEN 'empty'
            WHEN h.line = CASE o.bucket
                 WHEN 'snapshots-playlist' THEN 'uri,date_added,main_artist,track_name,popularity'
                 WHEN 'snapshots-features' THEN 'uri,date,danceability,energy,key,mode,speechiness,acousticness,instrumentalness,liveness,valence,tempo,duration_ms,time_signature,popularity'
                 END THEN 'ok'
            ELSE 'mismatch' END AS status,
       (SELECT count(*) FROM text_lines t WHERE t.bucket = o.bucket AND t.object_key = o.object_key
                                           AND t.line_no > 0 AND t.line <> '') AS data_lines
FROM stored_objects o
LEFT JOIN text_lines h ON h.bucket = o.bucket AND h.object_key = o.object_key AND h.line_no = 0
WHERE ends_with(o.object_key, '.csv')
"""

PUBLISH_REPORT_SET = """
SELECT feature, strftime(date, '%m-%d-%Y') AS date, min_value AS min, max_value AS max,
       stddev_value AS stddev, mean_value AS avg
FROM profile
"""

UNMATCHED_SNAPSHOT_ENTRIES = """
SELECT s.playlist, s.snapshot_date, s.pos, s.uri, 'no_features' AS reason
FROM snapshot_rows s
WHERE NOT EXISTS (SELECT 1 FROM feature_catalog c WHERE c.playlist_uri = s.playlist_uri
                  AND c.snapshot_date = s.snapshot_date AND c.uri = s.uri)
"""

TYPED_FIELDS = """
       r->>'uri' AS uri,
       TRY_CAST(trim(r->>'danceability') AS DOUBLE) AS danceability,
       TRY_CAST(trim(r->>'energy') AS DOUBLE) AS energy,
       CASE WHEN regexp_full_match(trim(r->>'key'), '[+-]?[0-9]+') THEN TRY_CAST(trim(r->>'key') AS INTEGER) END AS key,
       CASE WHEN regexp_full_match(trim(r->>'mode'), '[+-]?[0-9]+') THEN TRY_CAST(trim(r->>'mode') AS INTEGER) END AS mode,
       TRY_CAST(trim(r->>'speechiness') AS DOUBLE) AS speechiness,
       TRY_CAST(trim(r->>'acousticness') AS DOUBLE) AS acousticness,
       TRY_CAST(trim(r->>'instrumentalness') AS DOUBLE) AS instrumentalness,
       TRY_CAST(trim(r->>'liveness') AS DOUBLE) AS liveness,
       TRY_CAST(trim(r->>'valence') AS DOUBLE) AS valence,
       TRY_CAST(trim(r->>'tempo') AS DOUBLE) AS tempo,
       TRY_CAST(trim(r->>'duration_ms') AS DOUBLE) AS duration_ms,
       CASE WHEN regexp_full_match(trim(r->>'time_signature'), '[+-]?[0-9]+') THEN TRY_CAST(trim(r->>'time_signature') AS INTEGER) END AS time_signature
"""

# Archived snapshot files enriched by position, for the objects in ``files``.
POSITIONAL = f"""
WITH labels AS ({DATASET_LABELS}),
files AS (
    SELECT l.bucket, l.object_key, l.playlist, l.label_date AS snapshot_date FROM labels l
    WHERE l.bucket = 'snapshots-playlist' AND l.dataset = 'playlist'
      AND l.object_key IN (SELECT object_key FROM chosen)
), entries AS (
    SELECT f.playlist, f.snapshot_date,
           CAST(row_number() OVER (PARTITION BY f.object_key ORDER BY t.line_no) - 1 AS INTEGER) AS idx,
           split_part(t.line, ',', 1) AS entry_uri,
           CAST(CASE WHEN regexp_full_match(trim(split_part(t.line, ',', -1), E' \\t\\r\\n'), '[+-]?[0-9]+')
                     THEN TRY_CAST(trim(split_part(t.line, ',', -1), E' \\t\\r\\n') AS INTEGER) END AS DOUBLE) AS popularity
    FROM files f JOIN text_lines t ON t.bucket = f.bucket AND t.object_key = f.object_key
    WHERE t.line_no > 0 AND t.line <> ''
), snaps AS (
    SELECT f.playlist, f.snapshot_date, r.playlist_uri FROM files f JOIN playlist_registry r USING (playlist)
), req AS (
    SELECT * FROM (
        SELECT q.*, s.playlist, row_number() OVER (PARTITION BY q.playlist_uri, q.snapshot_date, q.batch_no
                                                   ORDER BY q.requested_at DESC, q.request_id DESC) AS rn
        FROM feature_responses q JOIN snaps s USING (playlist_uri, snapshot_date)) WHERE rn = 1
), arr AS (
    SELECT *, CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY' THEN json_transform(body, '["JSON"]') END AS recs
    FROM req
), off AS (
    SELECT *, coalesce(sum(coalesce(len(recs), 0)) OVER (PARTITION BY playlist_uri, snapshot_date ORDER BY batch_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start_at
    FROM arr
), rec AS (
    SELECT playlist, snapshot_date, requested_at, start_at, recs, unnest(range(len(recs))) AS i FROM off WHERE recs IS NOT NULL
), typed AS (
    SELECT playlist, snapshot_date, CAST(start_at + i AS INTEGER) AS idx, CAST(requested_at AS DATE) AS date,
           {TYPED_FIELDS.replace("r->>", "recs[i + 1]->>")}
    FROM rec
)
SELECT t.playlist, t.snapshot_date, t.idx, t.uri, e.entry_uri, t.date, t.danceability, t.energy, t.key, t.mode,
       t.speechiness, t.acousticness, t.instrumentalness, t.liveness, t.valence, t.tempo, t.duration_ms,
       t.time_signature, e.popularity
FROM typed t LEFT JOIN entries e USING (playlist, snapshot_date, idx)
"""

ENRICH_SNAPSHOT_FILES = f"""
WITH chosen AS (SELECT object_key FROM stored_objects WHERE bucket = 'snapshots-playlist'),
result AS ({POSITIONAL})
SELECT * FROM result
"""

STREAM_ENRICH_ARCHIVED_FILES = f"""
WITH chosen AS (
    SELECT DISTINCT object_key FROM object_events
    WHERE starts_with(event_name, 'ObjectCreated') AND bucket = 'snapshots-playlist'
), result AS ({POSITIONAL})
SELECT playlist, snapshot_date, idx, uri, entry_uri, date, energy, popularity FROM result
"""

EXPLODE_ITEMS = """
WITH idx AS (SELECT *, unnest(range(len(items))) AS i FROM playlist_pages)
SELECT fetch_id, playlist_uri, snapshot_date, CAST(page_offset + i AS INTEGER) AS pos,
       items[i + 1].added_at AS added_at, items[i + 1].track.uri AS track_uri,
       items[i + 1].track.name AS track_name, items[i + 1].track.popularity AS popularity,
       items[i + 1].track.album.artists[1].name AS album_artist,
       items[i + 1].track.artists[1].name AS track_artist
FROM idx
"""

QUARANTINE_BAD_ITEMS = f"""
WITH k AS ({KEPT_PAGES}),
reg AS (SELECT k.* FROM k WHERE playlist_uri IN (SELECT playlist_uri FROM playlist_registry WHERE playlist_uri IS NOT NULL)),
idx AS (SELECT playlist_uri, snapshot_date, page_offset, items, unnest(range(len(items))) AS i FROM reg),
bad AS (
    SELECT playlist_uri, snapshot_date, CAST(page_offset + i AS INTEGER) AS pos,
           CASE WHEN items[i + 1].track IS NULL THEN 'null_track'
                WHEN items[i + 1].track.uri IS NULL THEN 'null_uri'
                WHEN items[i + 1].track.album.artists[1].name IS NULL THEN 'no_album_artist' END AS reason
    FROM idx
)
SELECT * FROM bad WHERE reason IS NOT NULL
UNION ALL
SELECT playlist_uri, snapshot_date, CAST(NULL AS INTEGER), 'unregistered_playlist' FROM k
WHERE playlist_uri NOT IN (SELECT playlist_uri FROM playlist_registry WHERE playlist_uri IS NOT NULL)
"""

FEATURE_CORRELATION = f"""
WITH pairs AS (
    SELECT a.name AS feature_a, b.name AS feature_b
    FROM (SELECT unnest(string_split('{MEASURE_LIST.replace(" ", "")}', ',')) AS name) a,
         (SELECT unnest(string_split('{MEASURE_LIST.replace(" ", "")}', ',')) AS name) b
    WHERE a.name < b.name
), l AS (SELECT playlist, date, pos, feature, value FROM measure_long),
xy AS (
    SELECT p.feature_a, p.feature_b, x.date, x.value AS x, y.value AS y
    FROM pairs p
    JOIN l x ON x.feature = p.feature_a
    JOIN l y ON y.feature = p.feature_b AND y.playlist = x.playlist AND y.date = x.date AND y.pos = x.pos
)
SELECT date, feature_a, feature_b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
       CASE WHEN var_pop(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) = 0
              OR var_pop(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) = 0 THEN NULL
            ELSE covar_pop(x, y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)
                 / sqrt(var_pop(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)
                        * var_pop(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)) END AS corr
FROM xy GROUP BY date, feature_a, feature_b
"""

FEATURE_DRIFT = """
WITH v AS (SELECT date, feature, value FROM measure_long WHERE value IS NOT NULL),
r AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM v GROUP BY feature),
b AS (
    SELECT v.date, v.feature,
           CASE WHEN r.hi = r.lo THEN 0
                ELSE CAST(least(floor((v.value - r.lo) / ((r.hi - r.lo) / 10)), 9) AS INTEGER) END AS bin
    FROM v JOIN r USING (feature)
), c AS (SELECT date, feature, bin, count(*) AS c FROM b GROUP BY ALL),
t AS (
    SELECT date, feature, sum(c) AS total,
           lag(date) OVER (PARTITION BY feature ORDER BY date) AS prev_date
    FROM c GROUP BY date, feature
), grid AS (SELECT t.*, unnest(range(10)) AS bin FROM t),
s AS (
    SELECT g.date, g.feature, g.bin, g.prev_date, greatest(coalesce(c.c, 0) / g.total, 0.0001) AS p
    FROM grid g LEFT JOIN c USING (date, feature, bin)
)
SELECT s.date, s.feature, s.prev_date, sum((s.p - q.p) * ln(s.p / q.p)) AS psi
FROM s JOIN s q ON q.date = s.prev_date AND q.feature = s.feature AND q.bin = s.bin
GROUP BY s.date, s.feature, s.prev_date
"""

STREAM_NOTIFICATION_DEDUP = """
SELECT event_id, any_value(event_time) AS event_time, any_value(event_name) AS event_name,
       any_value(bucket) AS bucket, any_value(object_key) AS object_key, any_value(object_size) AS object_size
FROM object_events GROUP BY event_id
"""

STREAM_ARRIVAL_COUNTS = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM object_events)
SELECT bucket, CAST(event_time AS DATE) AS day,
       count(*) FILTER (WHERE starts_with(event_name, 'ObjectCreated')) AS created,
       count(*) FILTER (WHERE starts_with(event_name, 'ObjectRemoved')) AS deleted,
       sum(object_size) FILTER (WHERE starts_with(event_name, 'ObjectCreated')) AS bytes
FROM e GROUP BY ALL
"""

MEASURE_NAMES = MEASURE_LIST.replace(" ", "").split(",")[:-1]

NOT_NUMBER = " OR ".join(
    f"coalesce(json_type(recs[i + 1], '$.{f}') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'), true)" for f in MEASURE_NAMES
)

LOOKUP_VALIDATION = f"""
WITH req AS (SELECT DISTINCT ON (request_id) * FROM feature_responses),
arr AS (
    SELECT request_id, playlist_uri, snapshot_date,
           CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY'
                THEN json_transform(body, '["JSON"]') END AS recs
    FROM req
), items AS (
    SELECT request_id, recs, unnest(range(len(recs))) AS i FROM arr WHERE recs IS NOT NULL
), counted AS (
    SELECT request_id,
           count(*) FILTER (WHERE recs[i + 1] IS NULL OR json_type(recs[i + 1]) = 'NULL') AS null_records,
           count(*) FILTER (WHERE recs[i + 1] IS NOT NULL AND json_type(recs[i + 1]) <> 'NULL'
                            AND (recs[i + 1]->>'uri' IS NULL OR {NOT_NUMBER})) AS bad_records
    FROM items GROUP BY request_id
)
SELECT a.request_id, a.playlist_uri, a.snapshot_date,
       CAST(coalesce(len(a.recs), 0) AS INTEGER) AS records,
       CAST(coalesce(c.null_records, 0) AS INTEGER) AS null_records,
       CAST(coalesce(c.bad_records, 0) AS INTEGER) AS bad_records,
       a.recs IS NOT NULL AND coalesce(c.null_records, 0) + coalesce(c.bad_records, 0) = 0 AS valid
FROM arr a LEFT JOIN counted c USING (request_id)
"""

CATALOG_QUARANTINE = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM feature_responses),
arr AS (
    SELECT request_id, playlist_uri, snapshot_date, batch_no, requested_at,
           CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY'
                THEN json_transform(body, '["JSON"]') END AS recs
    FROM req
), items AS (
    SELECT request_id, playlist_uri, snapshot_date, batch_no, requested_at, recs, unnest(range(len(recs))) AS i
    FROM arr WHERE recs IS NOT NULL
)
SELECT request_id, playlist_uri, snapshot_date, batch_no, requested_at, CAST(NULL AS INTEGER) AS idx, 'bad_body' AS reason
FROM arr WHERE recs IS NULL
UNION ALL
SELECT request_id, playlist_uri, snapshot_date, batch_no, requested_at, CAST(i AS INTEGER),
       CASE WHEN recs[i + 1] IS NULL OR json_type(recs[i + 1]) = 'NULL' THEN 'null_record' ELSE 'no_uri' END
FROM items
WHERE recs[i + 1] IS NULL OR json_type(recs[i + 1]) = 'NULL' OR recs[i + 1]->>'uri' IS NULL
"""

SNAP = ["snapshot_rows"]
OBS = ["observations"]
LONG = ["measure_long"]

STATEMENTS = {
    "duration_seconds": (OBS, DURATION_SECONDS),
    "unpivot_measures": (LONG, UNPIVOT_MEASURES),
    "enrich_with_run_date": (["snapshot_rows", "feature_catalog"], ENRICH_WITH_RUN_DATE),
    "playlist_feature_profile": (LONG, PLAYLIST_FEATURE_PROFILE),
    "genre_feature_profile": (LONG, GENRE_FEATURE_PROFILE),
    "weekly_feature_profile": (LONG, WEEKLY_FEATURE_PROFILE),
    "market_feature_profile": (LONG, MARKET_FEATURE_PROFILE),
    "feature_change_between_snapshots": (LONG, FEATURE_CHANGE_BETWEEN_SNAPSHOTS),
    "feature_moving_average": (LONG, FEATURE_MOVING_AVERAGE),
    "feature_trend": (LONG, FEATURE_TREND),
    "feature_outliers": (LONG, FEATURE_OUTLIERS),
    "unenriched_snapshots": (["snapshot_rows", "observations"], UNENRICHED_SNAPSHOTS),
    "catalog_conflicts": (["lookup_records"], CATALOG_CONFLICTS),
    "enrichment_lag": ([], ENRICHMENT_LAG),
    "duration_unit_anomalies": (["feature_catalog"], DURATION_ANOMALIES),
    "repaired_durations": (["feature_catalog"], REPAIRED_DURATIONS),
    "asof_enrichment": (["snapshot_rows", "lookup_records"], ASOF_ENRICHMENT),
    "track_feature_versions": (["lookup_records"], TRACK_FEATURE_VERSIONS),
    "unmatched_snapshot_entries": (["snapshot_rows", "feature_catalog"], UNMATCHED_SNAPSHOT_ENTRIES),
    "explode_items": ([], EXPLODE_ITEMS),
    "quarantine_bad_items": ([], QUARANTINE_BAD_ITEMS),
    "feature_correlation": (LONG, FEATURE_CORRELATION),
    "feature_drift": (LONG, FEATURE_DRIFT),
    "lookup_validation": ([], LOOKUP_VALIDATION),
    "catalog_quarantine": ([], CATALOG_QUARANTINE),
    "page_gap_audit": ([], PAGE_GAP_AUDIT),
    "registry_orphans": ([], REGISTRY_ORPHANS),
    "landing_delay": ([], LANDING_DELAY),
    "refetch_differences": ([], REFETCH_DIFFERENCES),
    "notification_dedup": ([], NOTIFICATION_DEDUP),
    "live_objects": ([], LIVE_OBJECTS),
    "filter_equals": ([], FILTER_EQUALS),
    "first_match": ([], FIRST_MATCH),
}
