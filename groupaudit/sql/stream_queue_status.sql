-- uses: status
SELECT image, diagnosis, age_x_sex, review_reason, priority_score, review_status, reviewed_diagnosis, review_seq FROM status
