-- One message per raw log line for topic 'hotitems'.
SELECT 'hotitems' AS topic, CAST(NULL AS VARCHAR) AS key, value FROM access_lines
