WITH m AS (SELECT split, image, count(*) AS mn FROM lesion_metadata GROUP BY ALL),
t AS (SELECT split, image, count(*) AS tn, count(DISTINCT (MEL, NV, BCC, AK, BKL, DF, VASC, SCC, UNK)) AS dn FROM lesion_truth GROUP BY ALL),
j AS (SELECT coalesce(m.split, t.split) AS split, m.mn, t.tn, t.dn FROM m FULL JOIN t ON m.split = t.split AND m.image = t.image)
SELECT split, coalesce(sum(mn), 0) AS metadata_rows, coalesce(sum(mn) FILTER (WHERE tn IS NULL), 0) AS unlabeled_rows,
  coalesce(sum(tn), 0) AS truth_rows, coalesce(sum(tn) FILTER (WHERE mn IS NULL), 0) AS orphan_truth_rows,
  count(*) FILTER (WHERE dn >= 2) AS conflicting_truth_images
FROM j GROUP BY split
