-- uses: counts
SELECT attribute,
  sum(abs(p - q)) / 2 AS total_variation_distance,
  sqrt(greatest(0.0, (sum(CASE WHEN p > 0 THEN p * log2(p / ((p + q) / 2)) ELSE 0 END)
                    + sum(CASE WHEN q > 0 THEN q * log2(q / ((p + q) / 2)) ELSE 0 END)) / 2)) AS jensen_shannon_distance,
  100.0 * max(abs(p - q)) AS max_abs_diff_pp,
  arg_min(group_value, (-abs(p - q), group_value)) AS largest_shift_group
FROM (
  SELECT attribute, group_value,
    coalesce(sum(n) FILTER (WHERE split = 'train'), 0) / max(tr) AS p,
    coalesce(sum(n) FILTER (WHERE split = 'test'), 0) / max(te) AS q
  FROM (
    SELECT *, sum(n) FILTER (WHERE split = 'train') OVER (PARTITION BY attribute) AS tr,
              sum(n) FILTER (WHERE split = 'test') OVER (PARTITION BY attribute) AS te
    FROM counts
  ) GROUP BY attribute, group_value
) GROUP BY attribute
