-- Non-null lookup records that name a track, one row per distinct request and
-- array position, with typed features (DuckDB dialect).
WITH req AS (
    SELECT DISTINCT ON (request_id) request_id, playlist_uri, snapshot_date, batch_no, requested_at, body
    FROM feature_responses
), arr AS (
    SELECT *, json_transform(body, '["JSON"]') AS recs FROM req
    WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY'
), rec AS (
    SELECT request_id, playlist_uri, snapshot_date, requested_at, unnest(range(len(recs))) AS idx, recs FROM arr
), fields AS (
    SELECT request_id, playlist_uri, snapshot_date, requested_at, idx, recs[idx + 1] AS r FROM rec
)
SELECT playlist_uri, snapshot_date, requested_at, request_id, idx,
       CAST(requested_at AS DATE) AS lookup_date,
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
FROM fields
WHERE r IS NOT NULL AND json_type(r) = 'OBJECT' AND r->>'uri' IS NOT NULL
