-- Rows with stripped length 7-25 and charge 2, 3 or 4.
SELECT * FROM spectral_library
WHERE length(StrippedPeptide) BETWEEN 7 AND 25 AND PrecursorCharge IN (2, 3, 4)
