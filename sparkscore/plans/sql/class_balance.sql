WITH members AS (
    SELECT split, row_id, target FROM ${stratified_split}
    UNION ALL SELECT 'all', row_id, target FROM applicants_train
    UNION ALL SELECT 'test', row_id, target FROM applicants_test
)
SELECT split, count(*) FILTER (target = 0) AS n_neg, count(*) FILTER (target = 1) AS n_pos,
       count(row_id) - count(target) AS n_unlabelled,
       n_pos / nullif(n_pos + n_neg, 0) AS pos_share, n_neg / greatest(n_pos, 1) AS pos_weight
FROM unnest(['all', 'train', 'valid', 'test']) t(split) LEFT JOIN members USING (split)
GROUP BY split
