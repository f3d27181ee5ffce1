-- Running total of each word in (doc_id, line, pos) order.
WITH l AS (
  SELECT doc_id, unnest(string_split(text, chr(10))) AS line_text,
         generate_subscripts(string_split(text, chr(10)), 1) AS line
  FROM documents
), t AS (
  SELECT doc_id, line, list_filter(string_split(line_text, ' '), lambda x: x <> '') AS ws FROM l
), o AS (
  SELECT doc_id, line, unnest(ws) AS word, generate_subscripts(ws, 1) AS pos FROM t
)
SELECT doc_id, CAST(line AS INTEGER) AS line, CAST(pos AS INTEGER) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY doc_id, line, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM o
