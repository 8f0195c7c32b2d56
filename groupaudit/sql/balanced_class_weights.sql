-- uses: frame
SELECT image, final_diagnosis, sample_weight, class_weight, sample_weight * class_weight AS fit_weight FROM (
  SELECT *, count(*) OVER () / ((SELECT count(DISTINCT final_diagnosis) FROM frame) * count(*) OVER (PARTITION BY final_diagnosis)) AS class_weight
  FROM frame
)
