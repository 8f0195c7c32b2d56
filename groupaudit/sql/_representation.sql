-- uses: counts
SELECT split, attribute, count(*) AS n_groups,
  100.0 * min(share) AS min_share_pct, 100.0 * max(share) AS max_share_pct,
  min(share) / max(share) AS min_to_max_ratio, 100.0 * (max(share) - min(share)) AS max_disparity_pp,
  CASE WHEN count(*) FILTER (WHERE share > 0) <= 1 THEN 1.0
       ELSE -sum(CASE WHEN share > 0 THEN share * ln(share) END) / ln(count(*) FILTER (WHERE share > 0)) END AS normalized_entropy,
  2.0 * sum(rk * share) / (count(*) * sum(share)) - (count(*) + 1.0) / count(*) AS gini_concentration,
  arg_min(group_value, (n, group_value)) AS smallest_group,
  arg_min(group_value, (-n, group_value)) AS largest_group
FROM (
  SELECT *, n / sum(n) OVER (PARTITION BY split, attribute) AS share,
         row_number() OVER (PARTITION BY split, attribute ORDER BY n, group_value) AS rk
  FROM counts
) GROUP BY split, attribute
