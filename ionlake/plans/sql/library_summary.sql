-- Row count and exact distinct counts of a library.
SELECT count(*) AS rows,
       count(DISTINCT ProteinGroups) AS protein_groups,
       (SELECT count(DISTINCT p) FROM (SELECT unnest(string_split(ProteinGroups, ';')) AS p
                                       FROM spectral_library WHERE ProteinGroups IS NOT NULL) WHERE p <> '') AS proteins,
       count(DISTINCT ModifiedPeptide) AS modified_peptides,
       (SELECT count(*) FROM (SELECT DISTINCT ModifiedPeptide, PrecursorCharge FROM spectral_library)) AS precursors,
       count(DISTINCT StrippedPeptide) AS stripped_peptides
FROM spectral_library
