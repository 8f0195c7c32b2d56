-- Distinct posts with their problem: unparseable, no image, or NULL when valid.
SELECT post_id, received_at, body,
  CASE WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'unparseable'
       WHEN coalesce(json_type(body, '$.image'), 'NULL') <> 'VARCHAR' OR json_extract_string(body, '$.image') = '' THEN 'no image'
  END AS problem
FROM (SELECT DISTINCT ON (post_id) * FROM review_posts)
