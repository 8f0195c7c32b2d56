-- uses: status
SELECT CAST(row_number() OVER (ORDER BY priority_score DESC NULLS LAST, image, diagnosis NULLS LAST, age_x_sex) AS INTEGER) AS position,
       image, diagnosis, age_group, sex_clean, age_x_sex, review_reason, priority_score, review_status,
       reviewed_diagnosis, reviewer_notes
FROM status WHERE review_status = 'pending'
QUALIFY position <= 100
