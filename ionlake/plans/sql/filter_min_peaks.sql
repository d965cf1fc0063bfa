-- All rows of precursors with at least 6 noloss rows.
SELECT l.* FROM spectral_library l
JOIN (SELECT ModifiedPeptide, PrecursorCharge FROM spectral_library
      GROUP BY 1, 2 HAVING count(*) FILTER (WHERE FragmentLossType = 'noloss') >= 6) k
  USING (ModifiedPeptide, PrecursorCharge)
