SELECT row_id, target,
       CASE WHEN row_number() OVER (PARTITION BY target ORDER BY md5(row_id || ':split'), row_id)
                 <= floor(0.2 * count(*) OVER (PARTITION BY target) + 0.5)
            THEN 'valid' ELSE 'train' END AS split
FROM applicants_train
