-- Runs of adjacent rows with one precursor.
WITH f AS (SELECT row_no, ModifiedPeptide, PrecursorCharge,
                  CASE WHEN lag(ModifiedPeptide) OVER w IS NOT DISTINCT FROM ModifiedPeptide
                        AND lag(PrecursorCharge) OVER w IS NOT DISTINCT FROM PrecursorCharge
                        AND lag(row_no) OVER w IS NOT NULL THEN 0 ELSE 1 END AS start
           FROM spectral_library WINDOW w AS (ORDER BY row_no)),
     b AS (SELECT *, sum(start) OVER (ORDER BY row_no) AS block FROM f)
SELECT ModifiedPeptide, PrecursorCharge, min(row_no) AS first_row_no, max(row_no) AS last_row_no, count(*) AS n_rows
FROM b GROUP BY block, ModifiedPeptide, PrecursorCharge
