-- uses: cases
-- Rows per (split, attribute, group_value) for the three fairness attributes.
SELECT split, attribute, group_value, count(*) AS n FROM (
  SELECT split, 'sex_clean' AS attribute, sex_clean AS group_value FROM cases
  UNION ALL SELECT split, 'age_group', age_group FROM cases
  UNION ALL SELECT split, 'age_x_sex', age_x_sex FROM cases
) GROUP BY ALL
