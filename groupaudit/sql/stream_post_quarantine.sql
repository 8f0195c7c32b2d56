-- uses: posts
SELECT post_id, received_at, body, problem AS reason FROM posts WHERE problem IS NOT NULL
