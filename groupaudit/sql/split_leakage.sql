SELECT image, count(*) FILTER (WHERE split = 'train') AS train_rows, count(*) FILTER (WHERE split = 'test') AS test_rows,
  count(DISTINCT (age_approx, sex)) = 1 AS same_demographics
FROM lesion_metadata GROUP BY image
HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'test') > 0
