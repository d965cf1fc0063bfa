-- Distinct precursors per charge.
SELECT PrecursorCharge, count(*) AS count
FROM (SELECT DISTINCT ModifiedPeptide, PrecursorCharge FROM spectral_library)
GROUP BY 1 ORDER BY 1
