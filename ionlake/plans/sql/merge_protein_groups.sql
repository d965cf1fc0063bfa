-- Per peptide, the sorted union of accessions from the library and the search report.
WITH u AS (SELECT StrippedPeptide AS peptide, ProteinGroups AS g FROM spectral_library
           UNION ALL SELECT pep_stripped_sequence, pg_protein_groups FROM search_report),
     a AS (SELECT DISTINCT peptide, unnest(string_split(g, ';')) AS acc FROM u WHERE g IS NOT NULL)
SELECT peptide, string_agg(acc, ';' ORDER BY acc) AS protein_groups, count(*)::INTEGER AS n_proteins
FROM a WHERE acc <> '' GROUP BY peptide
