-- uses: queue, latest
-- Queue rows with their latest stored review; no review or a null status is pending.
SELECT q.image, q.diagnosis, q.age_group, q.sex_clean, q.age_x_sex, q.age_x_sex_ratio_to_uniform,
       q.diagnosis_age_x_sex_n, q.review_reason, q.priority_score,
       coalesce(l.review_status, 'pending') AS review_status, l.reviewed_diagnosis, l.reviewed_age, l.reviewed_sex,
       l.reviewer_confidence, l.reviewer_notes, l.reviewed_at, l.review_seq
FROM queue q LEFT JOIN latest l ON l.image = q.image
