-- Posts whose key contains '1_', ignoring case.
SELECT post_key, author, ts, content FROM posts WHERE contains(lower(post_key), '1_')
