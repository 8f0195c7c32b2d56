-- uses: decisions, post_records
-- Per case the streamed record that arrived last, else the newest row of the log.
SELECT image, review_status, reviewed_diagnosis, reviewed_age, reviewed_sex, reviewer_confidence, reviewer_notes, reviewed_at, source, source_id
FROM (
  SELECT image, review_status, reviewed_diagnosis, reviewed_age, reviewed_sex, reviewer_confidence, reviewer_notes, reviewed_at, 'log' AS source, review_seq AS source_id, NULL AS arrived FROM label_reviews
  UNION ALL
  SELECT image, review_status, reviewed_diagnosis, reviewed_age, reviewed_sex, reviewer_confidence, reviewer_notes, reviewed_at, 'post', review_seq, reviewed_at FROM post_records
  UNION ALL
  SELECT image, review_status, reviewed_diagnosis, reviewed_age, reviewed_sex, reviewer_confidence, reviewer_notes, reviewed_at, 'submission', submission_id, reviewed_at FROM decisions WHERE accepted
)
QUALIFY row_number() OVER (PARTITION BY image ORDER BY arrived DESC NULLS LAST, source = 'submission' DESC, source_id DESC) = 1
