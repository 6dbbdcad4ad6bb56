-- Every stay of a track in a playlist (DuckDB dialect).
SELECT * FROM stays
