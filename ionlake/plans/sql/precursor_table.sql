-- The first row of each precursor.
SELECT * FROM spectral_library
QUALIFY row_number() OVER (PARTITION BY ModifiedPeptide, PrecursorCharge ORDER BY row_no) = 1
