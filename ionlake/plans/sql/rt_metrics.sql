-- RMSE, Pearson, Spearman (average ranks) and two R-squared forms on the test predictions.
WITH r AS (SELECT observed AS o, predicted AS p FROM rt_predictions WHERE file_name = 'test_pred.txt'
           QUALIFY row_number() OVER (PARTITION BY file_name, seq ORDER BY row_no DESC) = 1),
     k AS (SELECT o, p,
                  rank() OVER (ORDER BY o) + (count(*) OVER (PARTITION BY o) - 1) / 2.0 AS ro,
                  rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2.0 AS rp
           FROM r),
     m AS (SELECT avg(o) AS mo FROM r)
SELECT count(*) AS n,
       sqrt(avg((o - p) * (o - p))) AS rmse,
       corr(o, p) AS pearson,
       corr(ro, rp) AS spearman,
       1 - sum((o - p) * (o - p)) / sum((o - mo) * (o - mo)) AS r2,
       1 - sum((o - p) * (o - p)) / sum((p - mo) * (p - mo)) AS r2_pred
FROM k, m
