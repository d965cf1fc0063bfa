-- Length, missed-cleavage, charge and oxidation histograms in one table.
WITH peps AS (SELECT DISTINCT StrippedPeptide AS s FROM spectral_library),
     mods AS (SELECT DISTINCT ModifiedPeptide AS m FROM spectral_library),
     precs AS (SELECT DISTINCT ModifiedPeptide, PrecursorCharge FROM spectral_library)
SELECT 'length' AS metric, length(s)::INTEGER AS bucket, count(*) AS count FROM peps GROUP BY 2
UNION ALL
SELECT 'missed_cleavage', (length(s) - length(regexp_replace(s, '[KR]', '', 'g'))
        - CASE WHEN length(s) > 1 AND right(s, 1) IN ('K', 'R') THEN 1 ELSE 0 END)::INTEGER, count(*) FROM peps GROUP BY 2
UNION ALL
SELECT 'charge', PrecursorCharge, count(*) FROM precs GROUP BY 2
UNION ALL
SELECT 'oxidation', ((length(m) - length(replace(m, 'M[Oxidation', ''))) // 11)::INTEGER, count(*) FROM mods GROUP BY 2
