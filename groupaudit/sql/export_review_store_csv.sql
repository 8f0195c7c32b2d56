-- uses: latest
SELECT nullif(image, '') AS image, nullif(review_status, '') AS review_status, nullif(reviewed_diagnosis, '') AS reviewed_diagnosis,
       nullif(reviewed_age, '') AS reviewed_age, nullif(reviewed_sex, '') AS reviewed_sex,
       nullif(reviewer_confidence, '') AS reviewer_confidence, nullif(reviewer_notes, '') AS reviewer_notes,
       reviewed_at, review_seq
FROM latest
