-- uses: reviewed_training
SELECT diagnosis AS original_diagnosis, final_diagnosis, count(*) AS n
FROM reviewed_training WHERE diagnosis IS DISTINCT FROM final_diagnosis GROUP BY ALL
