-- uses: demographics, decoded
-- The stacked cases table: every metadata row joined to the distinct truth rows of its image and split.
SELECT d.image, d.age_approx, d.sex, d.split, t.diagnosis, t.MEL, t.NV, t.BCC, t.AK, t.BKL, t.DF, t.VASC, t.SCC, t.UNK,
       d.sex_clean, d.age, d.age_group, d.age_x_sex
FROM demographics d
LEFT JOIN (SELECT DISTINCT * FROM decoded) t ON t.image = d.image AND t.split = d.split
