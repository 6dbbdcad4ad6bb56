-- Observations: snapshot rows matched with the catalog (DuckDB dialect).
-- Reads the relations snapshot_rows and feature_catalog.
SELECT s.playlist, s.snapshot_date AS date, s.pos, s.uri, c.lookup_date AS enriched_on,
       c.danceability, c.energy, c.key, c.mode, c.speechiness, c.acousticness,
       c.instrumentalness, c.liveness, c.valence, c.tempo, c.duration_ms, c.time_signature,
       CAST(s.popularity AS DOUBLE) AS popularity
FROM snapshot_rows s
JOIN feature_catalog c
  ON c.playlist_uri = s.playlist_uri AND c.snapshot_date = s.snapshot_date AND c.uri = s.uri
