-- uses: queue
SELECT CAST(row_number() OVER (ORDER BY review_reason, age_x_sex_ratio_to_uniform, diagnosis_age_x_sex_n NULLS LAST,
         image, diagnosis NULLS LAST, age_x_sex) AS INTEGER) AS position,
       image, diagnosis, age_group, sex_clean, age_x_sex, age_x_sex_n, age_x_sex_ratio_to_uniform,
       diagnosis_age_x_sex_n, review_reason
FROM queue
QUALIFY position <= 50
