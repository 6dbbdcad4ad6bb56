-- Numbered text lines of every stored object (DuckDB dialect).
WITH split AS (
    SELECT bucket, object_key,
           regexp_split_to_array(regexp_replace(body, '\r?\n$', ''), '\r?\n') AS parts
    FROM stored_objects WHERE body <> ''
)
SELECT bucket, object_key, CAST(i AS INTEGER) AS line_no, parts[i + 1] AS line
FROM (SELECT *, unnest(range(len(parts))) AS i FROM split)
