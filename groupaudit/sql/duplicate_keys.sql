SELECT coalesce(sum(n - 1), 0) AS duplicates_within_split,
       (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM lesion_metadata GROUP BY image HAVING count(*) > 1)) AS rows_with_repeated_image
FROM (SELECT count(*) AS n FROM lesion_metadata GROUP BY split, image)
