-- Shared: the raw applicants with one row per column, the target and the synthetic sex included.
WITH everyone AS (
    SELECT 'train' AS dataset, *, md5(row_id || ':42') < '8' AS sex_num FROM applicants_train
    UNION ALL BY NAME
    SELECT 'test' AS dataset, *, md5(row_id || ':43') < '8' AS sex_num FROM applicants_test
)
SELECT *
FROM (SELECT dataset, row_id, target AS label, COLUMNS(* EXCLUDE (dataset, row_id))::DOUBLE FROM everyone)
UNPIVOT INCLUDE NULLS (x FOR feature IN (target, ${MEASURES}, sex_num))
