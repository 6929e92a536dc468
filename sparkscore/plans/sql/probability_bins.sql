SELECT run_id, split, bin_no, (bin_no - 1) / 5 AS bin_low, bin_no / 5 AS bin_high,
       count(*) FILTER (y_prob > (bin_no - 1) / 5 AND y_prob <= bin_no / 5) AS n
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS bin_no FROM holdout_scores)
GROUP BY run_id, split, bin_no
