-- Distinct stripped peptides per length.
SELECT length(StrippedPeptide)::INTEGER AS length, count(*) AS count
FROM (SELECT DISTINCT StrippedPeptide FROM spectral_library)
GROUP BY 1 ORDER BY 1
