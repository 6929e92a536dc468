WITH points AS (SELECT * FROM ${score_thresholds} WHERE split = 'valid')
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY threshold) AS point_no, threshold,
       if(n_pos = 0, 1, tp / n_pos) AS recall, tp / (tp + fp) AS "precision"
FROM points
UNION ALL
SELECT run_id, count(*) + 1, NULL, 0, 1 FROM points GROUP BY run_id
