-- Per reference run: rows, precursors, stripped peptides and median MS1 response of each
-- precursor's first row.
WITH f AS (SELECT ReferenceRun, ModifiedPeptide, PrecursorCharge, ReferenceRunMS1Response AS ms1,
                  count(*) OVER (PARTITION BY ReferenceRun, ModifiedPeptide, PrecursorCharge) AS n
           FROM spectral_library
           QUALIFY row_number() OVER (PARTITION BY ReferenceRun, ModifiedPeptide, PrecursorCharge ORDER BY row_no) = 1)
SELECT f.ReferenceRun, sum(n) AS rows, count(*) AS precursors,
       (SELECT count(DISTINCT StrippedPeptide) FROM spectral_library s WHERE s.ReferenceRun IS NOT DISTINCT FROM f.ReferenceRun)
         AS stripped_peptides,
       median(ms1) AS median_ms1_response
FROM f GROUP BY f.ReferenceRun
