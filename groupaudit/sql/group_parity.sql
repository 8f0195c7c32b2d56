-- uses: counts
SELECT attribute, group_value, n_test, n_train, share_test, share_train, overall_share, uniform_share,
  share_train / uniform_share AS train_ratio_to_uniform, share_train / overall_share AS train_ratio_to_overall,
  share_test / uniform_share AS test_ratio_to_uniform, share_test / overall_share AS test_ratio_to_overall,
  100.0 * (share_test - share_train) AS test_minus_train_pp,
  CASE WHEN share_train = 0 THEN NULL ELSE share_test / share_train END AS test_to_train_ratio,
  (share_train / uniform_share < 0.8 OR share_test / uniform_share < 0.8) AS underrepresented_vs_uniform
FROM (
  SELECT attribute, group_value, n_test, n_train,
    coalesce(n_test / max(rows_test) OVER (PARTITION BY attribute), 0.0) AS share_test,
    coalesce(n_train / max(rows_train) OVER (PARTITION BY attribute), 0.0) AS share_train,
    (n_train + n_test) / sum(n_all) OVER (PARTITION BY attribute) AS overall_share,
    1.0 / count(*) OVER (PARTITION BY attribute) AS uniform_share
  FROM (
    SELECT attribute, group_value,
      coalesce(sum(n) FILTER (WHERE split = 'train'), 0) AS n_train,
      coalesce(sum(n) FILTER (WHERE split = 'test'), 0) AS n_test,
      sum(n) AS n_all,
      max(tr) AS rows_train, max(te) AS rows_test
    FROM (
      SELECT *, sum(n) FILTER (WHERE split = 'train') OVER (PARTITION BY attribute) AS tr,
                sum(n) FILTER (WHERE split = 'test') OVER (PARTITION BY attribute) AS te
      FROM counts
    ) GROUP BY attribute, group_value
  )
)
