WITH typed AS (
    SELECT dataset, column_name,
           CASE WHEN bool_and(regexp_full_match(field, ${INTEGER})) THEN 'integer'
                WHEN bool_or(x IS NULL AND field NOT IN (${NULL_WORDS})) THEN 'text'
                ELSE 'float' END AS column_type
    FROM (SELECT DISTINCT dataset, column_name FROM ${extract_columns})
    LEFT JOIN ${extract_fields} USING (dataset, column_name)
    WHERE column_name <> '' AND dataset IN ('train', 'test')
    GROUP BY dataset, column_name
)
SELECT column_name,
       max(column_type) FILTER (dataset = 'train') AS train_type,
       max(column_type) FILTER (dataset = 'test') AS test_type,
       test_type IS NULL AS only_in_train,
       coalesce(train_type = test_type, false) AS same_type
FROM typed GROUP BY column_name
