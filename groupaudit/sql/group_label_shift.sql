-- uses: cases
WITH c AS (
  SELECT age_x_sex, split, diagnosis, count(*) AS n FROM cases
  WHERE diagnosis IN ('MEL', 'NV', 'BCC', 'AK', 'BKL', 'DF', 'VASC', 'SCC') AND split IN ('train', 'test')
  GROUP BY ALL
),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY age_x_sex, split) AS share FROM c),
a AS (
  SELECT age_x_sex, diagnosis,
    coalesce(sum(share) FILTER (WHERE split = 'train'), 0.0) AS p, coalesce(sum(share) FILTER (WHERE split = 'test'), 0.0) AS q,
    sum(n) FILTER (WHERE split = 'train') AS train_n, sum(n) FILTER (WHERE split = 'test') AS test_n
  FROM s GROUP BY ALL
)
SELECT age_x_sex, CAST(coalesce(sum(train_n), 0) AS BIGINT) AS train_rows, CAST(coalesce(sum(test_n), 0) AS BIGINT) AS test_rows,
  sum(abs(p - q)) / 2 AS total_variation_distance,
  arg_min(diagnosis, (-abs(p - q), diagnosis)) AS largest_shift_label,
  100.0 * max(abs(p - q)) AS largest_shift_pp
FROM a GROUP BY age_x_sex
HAVING coalesce(sum(train_n), 0) > 0 AND coalesce(sum(test_n), 0) > 0
