-- uses: posts
-- Review records of valid posts, defaults applied to absent or null keys.
SELECT json_extract_string(body, '$.image') AS image,
  coalesce(json_extract_string(body, '$.review_status'), 'confirm labels') AS review_status,
  json_extract_string(body, '$.reviewed_diagnosis') AS reviewed_diagnosis,
  json_extract_string(body, '$.reviewed_age') AS reviewed_age,
  json_extract_string(body, '$.reviewed_sex') AS reviewed_sex,
  coalesce(json_extract_string(body, '$.reviewer_confidence'), 'medium') AS reviewer_confidence,
  coalesce(json_extract_string(body, '$.reviewer_notes'), '') AS reviewer_notes,
  received_at AS reviewed_at, post_id AS review_seq
FROM posts WHERE problem IS NULL
