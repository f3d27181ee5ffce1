-- Posts of author '1' by equality.
SELECT post_key, author, ts, content FROM posts WHERE author = '1'
