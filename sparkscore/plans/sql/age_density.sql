WITH ages AS (
    SELECT age AS v, min(age) OVER () AS lo, max(age) OVER () AS hi,
           stddev_samp(age) OVER () * pow(count(*) OVER (), -0.2) AS h
    FROM applicants_train WHERE age IS NOT NULL
),
points AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS age
    FROM (SELECT *, unnest(range(200)) AS point_no FROM ages WHERE lo < hi)
)
SELECT point_no::INT AS point_no, age, avg(exp(-pow((age - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density,
       density * count(*) * (hi - lo) / 30 AS scaled_count
FROM points GROUP BY point_no, age, lo, hi
