-- Text records with a null line.
SELECT DISTINCT ON (_partition, _offset) _partition, _offset, _ts, key, 'null_value' AS reason
FROM text_lines WHERE value IS NULL
