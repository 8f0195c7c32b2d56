SELECT CAST(reviewed_at AS DATE) AS review_day,
  coalesce(lower(regexp_replace(review_status, '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g')), 'unknown') AS status,
  count(DISTINCT review_seq) AS reviews
FROM label_reviews WHERE reviewed_at IS NOT NULL GROUP BY ALL
