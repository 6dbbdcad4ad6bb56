-- Changes of mean measures by tracks that entered, left and stayed (DuckDB dialect).
WITH v AS (
    SELECT playlist, feature, date, uri, value FROM measure_long WHERE value IS NOT NULL
), dates AS (
    SELECT *, lag(date) OVER (PARTITION BY playlist, feature ORDER BY date) AS prev_date
    FROM (SELECT DISTINCT playlist, feature, date FROM v)
), entries AS (
    SELECT d.playlist, d.feature, d.date, d.prev_date, v.uri, v.value, v.date = d.date AS now
    FROM dates d JOIN v ON v.playlist = d.playlist AND v.feature = d.feature AND v.date IN (d.date, d.prev_date)
    WHERE d.prev_date IS NOT NULL
), marked AS (
    SELECT *, bool_or(now) OVER w AS in_now, bool_or(NOT now) OVER w AS in_prev FROM entries
    WINDOW w AS (PARTITION BY playlist, feature, date, uri)
), means AS (
    SELECT playlist, date, feature, prev_date,
           count(DISTINCT uri) FILTER (NOT in_prev) AS entered, count(DISTINCT uri) FILTER (NOT in_now) AS departed,
           count(DISTINCT uri) FILTER (in_now AND in_prev) AS stayed,
           avg(value) FILTER (now) AS m1, avg(value) FILTER (NOT now) AS m0,
           avg(value) FILTER (now AND in_prev) AS s1, avg(value) FILTER (NOT now AND in_now) AS s0
    FROM marked GROUP BY ALL
)
SELECT playlist, date, feature, prev_date, entered, departed, stayed,
       CAST(round(CAST(m1 - m0 AS DECIMAL(38,8)), 6) AS DOUBLE) AS delta,
       CAST(round(CAST(m1 - s1 AS DECIMAL(38,8)), 6) AS DOUBLE) AS by_entered,
       CAST(round(CAST(s0 - m0 AS DECIMAL(38,8)), 6) AS DOUBLE) AS by_departed,
       CAST(round(CAST(s1 - s0 AS DECIMAL(38,8)), 6) AS DOUBLE) AS by_stayed
FROM means
