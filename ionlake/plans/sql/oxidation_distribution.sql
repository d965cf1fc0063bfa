-- Distinct modified peptides per number of oxidised methionines (both notations).
SELECT ((length(ModifiedPeptide) - length(replace(ModifiedPeptide, 'M[Oxidation', ''))) // 11)::INTEGER AS oxidations,
       count(*) AS count
FROM (SELECT DISTINCT ModifiedPeptide FROM spectral_library)
GROUP BY 1 ORDER BY 1
