-- Twice the ceil(0.95 n)-th smallest absolute error, absolute and relative to the RT range.
WITH r AS (SELECT observed AS o, predicted AS p FROM rt_predictions WHERE file_name = 'test_pred.txt'
           QUALIFY row_number() OVER (PARTITION BY file_name, seq ORDER BY row_no DESC) = 1),
     e AS (SELECT abs(o - p) AS err, row_number() OVER (ORDER BY abs(o - p)) AS rn FROM r),
     s AS (SELECT count(*) AS n, max(o) - min(o) AS rng FROM r)
SELECT s.n, 2 * e.err AS window, 2 * e.err / s.rng AS relative
FROM s LEFT JOIN e ON e.rn = ceil(s.n * 0.95)
