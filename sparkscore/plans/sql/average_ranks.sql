SELECT row_id, COLUMNS(* EXCLUDE (row_id)) AS "\0_rank"
FROM (
    SELECT row_id, feature,
           CASE WHEN x IS NOT NULL THEN rank() OVER (PARTITION BY feature ORDER BY x NULLS LAST)
                                        + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 END AS average_rank
    FROM ${applicant_values} WHERE dataset = 'train'
)
PIVOT (max(average_rank) FOR feature IN (${MEASURE_NAMES}))
