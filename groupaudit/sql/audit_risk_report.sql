-- uses: representation, shift
SELECT r.split, r.attribute, r.n_groups, r.smallest_group, r.largest_group, r.min_to_max_ratio, r.max_disparity_pp,
  r.normalized_entropy,
  CASE WHEN r.min_to_max_ratio < 0.5 THEN 'high imbalance' WHEN r.min_to_max_ratio < 0.8 THEN 'moderate imbalance'
       ELSE 'balanced by ratio threshold' END AS representation_warning,
  s.total_variation_distance, s.largest_shift_group,
  CASE WHEN s.total_variation_distance IS NULL THEN NULL
       WHEN s.total_variation_distance >= 0.05 THEN 'review train/test shift'
       WHEN s.total_variation_distance >= 0.02 THEN 'small train/test shift' ELSE 'low train/test shift' END AS split_shift_warning
FROM representation r LEFT JOIN shift s USING (attribute)
