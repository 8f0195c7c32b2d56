-- uses: queue
SELECT image, diagnosis, age, age_group, sex_clean, age_x_sex, age_x_sex_n, age_x_sex_share,
       age_x_sex_ratio_to_uniform, diagnosis_age_x_sex_n, review_reason, priority_score
FROM queue
