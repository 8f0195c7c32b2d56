-- uses: decisions, post_records
-- Per case the newest accepted answer, else the newest valid post, else the newest row of the log.
SELECT image, review_status, reviewed_diagnosis, reviewer_confidence, reviewer_notes, reviewed_at, source, source_id
FROM (
  SELECT image, review_status, reviewed_diagnosis, reviewer_confidence, reviewer_notes, reviewed_at, 'log' AS source, review_seq AS source_id, 1 AS rank FROM label_reviews
  UNION ALL
  SELECT image, review_status, reviewed_diagnosis, reviewer_confidence, reviewer_notes, reviewed_at, 'post', review_seq, 2 FROM post_records
  UNION ALL
  SELECT image, review_status, reviewed_diagnosis, reviewer_confidence, reviewer_notes, reviewed_at, 'submission', submission_id, 3 FROM decisions WHERE accepted
)
QUALIFY row_number() OVER (PARTITION BY image ORDER BY rank DESC, source_id DESC) = 1
