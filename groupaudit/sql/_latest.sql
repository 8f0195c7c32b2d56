-- The review with the largest review_seq per exact image id.
SELECT image, review_status, reviewed_diagnosis, reviewed_age, reviewed_sex, reviewer_confidence,
       reviewer_notes, reviewed_at, review_seq
FROM (SELECT *, row_number() OVER (PARTITION BY image ORDER BY review_seq DESC) AS rn FROM label_reviews)
WHERE rn = 1
