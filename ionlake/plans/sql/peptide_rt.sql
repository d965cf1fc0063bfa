-- iRT of the first row of each modified peptide.
SELECT ModifiedPeptide, iRT FROM spectral_library
QUALIFY row_number() OVER (PARTITION BY ModifiedPeptide ORDER BY row_no) = 1
