-- Distinct modified peptides crossed with charges 2 and 3.
SELECT m.ModifiedPeptide, c.PrecursorCharge
FROM (SELECT DISTINCT ModifiedPeptide FROM spectral_library) m, (VALUES (2), (3)) c(PrecursorCharge)
