-- uses: weak
SELECT training_run_id, age_x_sex, n, accuracy, mean_confidence, global_accuracy FROM weak WHERE weak
