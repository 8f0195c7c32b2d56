-- uses: cases
SELECT attribute, split, value, n, 100.0 * n / sum(n) OVER (PARTITION BY attribute, split) AS pct_within_split FROM (
  SELECT attribute, split, value, count(*) AS n FROM (
    SELECT split, 'sex_clean' AS attribute, sex_clean AS value FROM cases
    UNION ALL SELECT split, 'age_group', age_group FROM cases
    UNION ALL SELECT split, 'age_x_sex', age_x_sex FROM cases
    UNION ALL SELECT split, 'diagnosis', diagnosis FROM cases
  ) WHERE value IS NOT NULL GROUP BY ALL
)
