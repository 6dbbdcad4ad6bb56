-- Unbroken runs of snapshots that list a track (DuckDB dialect).
-- Reads the relation listings.
WITH snaps AS (
    SELECT playlist, snapshot_date, row_number() OVER w AS no, lead(snapshot_date) OVER w AS next_date
    FROM (SELECT DISTINCT playlist, snapshot_date FROM listings)
    WINDOW w AS (PARTITION BY playlist ORDER BY snapshot_date)
), runs AS (
    SELECT *, no - row_number() OVER (PARTITION BY playlist, uri ORDER BY no) AS run
    FROM listings JOIN snaps USING (playlist, snapshot_date) WHERE uri IS NOT NULL
)
SELECT playlist, uri, min(snapshot_date) AS entered_on, max(snapshot_date) AS last_on,
       CASE WHEN bool_or(next_date IS NULL) THEN NULL ELSE max(next_date) END AS left_on,
       count(*) AS snapshots, min(no) > 1 AS known_start
FROM runs GROUP BY playlist, uri, run
