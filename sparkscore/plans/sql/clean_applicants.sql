SELECT dataset, row_id, target, ${MEASURES}, if(sex_num = 1, 'male', 'female') AS sex, sex_num::INT AS sex_num
FROM (SELECT dataset, row_id, target, feature, x FROM ${clean_values})
PIVOT (max(x) FOR feature IN (${MEASURE_NAMES}, 'sex_num'))
