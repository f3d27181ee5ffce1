WITH searches(search) AS (VALUES ('café'), ('sto zel')),
asked AS (SELECT DISTINCT search, unnest(string_split_regex(lower(search), '[ \t\r\n]+')) AS word FROM searches),
cut AS (SELECT post_key, list_filter(string_split_regex(lower(content), '[ \t\r\n]+'), lambda w: w <> '') AS words FROM posts),
whole AS (SELECT count(*) AS n, avg(len(words)) AS a FROM cut),
counted AS (
    SELECT post_key, l, word, count(*) AS f
    FROM (SELECT post_key, len(words) AS l, unnest(words) AS word FROM cut) GROUP BY ALL
),
holders AS (SELECT word, count(*) AS d FROM counted GROUP BY word),
scored AS (
    SELECT search, post_key,
           round(sum(ln(1 + (n - d + 0.5::DOUBLE) / (d + 0.5::DOUBLE)) * 2.2::DOUBLE * f / (f + 1.2::DOUBLE * (0.25::DOUBLE + 0.75::DOUBLE * l / a))), 9) AS score
    FROM asked JOIN counted USING (word) JOIN holders USING (word) CROSS JOIN whole
    GROUP BY search, post_key
)
SELECT search, post_key, score, CAST(row_number() OVER w AS INTEGER) AS rnk
FROM scored WINDOW w AS (PARTITION BY search ORDER BY score DESC, post_key)
QUALIFY rnk <= 10
