WITH ages AS (
    SELECT age, min(age) OVER () AS lo, max(age) OVER () AS hi FROM applicants_train WHERE age IS NOT NULL
),
counted AS (
    SELECT if(lo = hi, 15, least(30 * (age - lo) // (hi - lo), 29)) AS bin_no, count(*) AS n FROM ages GROUP BY 1
),
bins AS (
    SELECT unnest(range(30)) AS bin_no, lo - if(lo = hi, 0.5e0, 0) AS lowest, greatest(hi - lo, 1) AS extent
    FROM (SELECT DISTINCT lo, hi FROM ages)
)
SELECT bin_no::INT AS bin_no, lowest + bin_no * extent / 30 AS bin_low,
       lowest + (bin_no + 1) * extent / 30 AS bin_high, coalesce(n, 0) AS n
FROM bins LEFT JOIN counted USING (bin_no)
