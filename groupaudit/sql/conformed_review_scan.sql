SELECT image, review_status, reviewed_diagnosis, reviewed_age, reviewed_sex, reviewer_confidence,
       reviewer_notes, reviewed_at, review_seq
FROM label_reviews
