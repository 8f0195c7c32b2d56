-- uses: post_records
SELECT image, review_status, reviewed_diagnosis, reviewed_age, reviewed_sex, reviewer_confidence, reviewer_notes,
  reviewed_at, review_seq AS post_id
FROM post_records QUALIFY row_number() OVER (PARTITION BY image ORDER BY review_seq DESC) = 1
