-- Length cut-off (95% coverage from length 7), charges 1-5 and at least 6 noloss rows.
WITH d AS (SELECT DISTINCT StrippedPeptide, length(StrippedPeptide) AS len FROM spectral_library
           WHERE length(StrippedPeptide) >= 7),
     h AS (SELECT len, count(*) AS n FROM d GROUP BY len),
     c AS (SELECT len, sum(n) OVER (ORDER BY len) AS cum, sum(n) OVER () AS total FROM h),
     cut AS (SELECT min(len) AS max_len FROM c WHERE cum >= 0.95 * total),
     k AS (SELECT ModifiedPeptide, PrecursorCharge FROM spectral_library
           GROUP BY 1, 2 HAVING count(*) FILTER (WHERE FragmentLossType = 'noloss') >= 6)
SELECT l.* FROM spectral_library l JOIN k USING (ModifiedPeptide, PrecursorCharge), cut
WHERE length(l.StrippedPeptide) BETWEEN 7 AND cut.max_len AND l.PrecursorCharge BETWEEN 1 AND 5
