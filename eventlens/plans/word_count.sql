-- Occurrences of every word: lines cut at line feeds, split at single spaces, empty pieces dropped.
WITH w AS (SELECT unnest(regexp_split_to_array(text, '[\n ]')) AS word FROM documents)
SELECT word, count(*) AS cnt FROM w WHERE word <> '' GROUP BY word
