-- One diagnosis per truth row: first column holding the largest non-null value; all-zero rows are unlabeled.
SELECT image, split, MEL, NV, BCC, AK, BKL, DF, VASC, SCC, UNK,
  CASE WHEN coalesce(MEL, 0) + coalesce(NV, 0) + coalesce(BCC, 0) + coalesce(AK, 0) + coalesce(BKL, 0)
          + coalesce(DF, 0) + coalesce(VASC, 0) + coalesce(SCC, 0) + coalesce(UNK, 0) = 0 THEN 'missing_or_unlabeled'
       WHEN MEL = g THEN 'MEL' WHEN NV = g THEN 'NV' WHEN BCC = g THEN 'BCC' WHEN AK = g THEN 'AK'
       WHEN BKL = g THEN 'BKL' WHEN DF = g THEN 'DF' WHEN VASC = g THEN 'VASC' WHEN SCC = g THEN 'SCC'
       WHEN UNK = g THEN 'UNK' END AS diagnosis
FROM (SELECT *, greatest(MEL, NV, BCC, AK, BKL, DF, VASC, SCC, UNK) AS g FROM lesion_truth)
