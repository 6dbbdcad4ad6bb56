-- Tracks that playlists adopted, before or after others (DuckDB dialect).
-- Reads the relation listings.
WITH firsts AS (
    SELECT playlist, min(snapshot_date) AS start FROM listings GROUP BY playlist
), debuts AS (
    SELECT playlist, uri, min(snapshot_date) AS debut FROM listings WHERE uri IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT d.playlist, d.uri, count(o.playlist) AS others, coalesce(bool_or(o.debut < d.debut), false) AS behind,
           coalesce(bool_or(o.debut <= d.debut), false) AS matched, min(o.debut) - any_value(d.debut) AS lead_days
    FROM debuts d JOIN firsts f ON f.playlist = d.playlist AND d.debut > f.start
    LEFT JOIN debuts o ON o.uri = d.uri AND o.playlist <> d.playlist GROUP BY d.playlist, d.uri
)
SELECT f.playlist, count(j.uri) AS adopted, count(*) FILTER (WHERE others > 0 AND NOT matched) AS led,
       count(*) FILTER (WHERE behind) AS followed,
       quantile_disc(lead_days, 0.5) FILTER (WHERE others > 0 AND NOT matched) AS lead_days
FROM firsts f LEFT JOIN judged j USING (playlist) GROUP BY f.playlist
