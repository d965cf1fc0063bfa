-- Distinct stripped peptides per number of missed tryptic cleavages.
SELECT (length(StrippedPeptide) - length(regexp_replace(StrippedPeptide, '[KR]', '', 'g'))
        - CASE WHEN length(StrippedPeptide) > 1 AND right(StrippedPeptide, 1) IN ('K', 'R') THEN 1 ELSE 0 END)::INTEGER
         AS missed_cleavages,
       count(*) AS count
FROM (SELECT DISTINCT StrippedPeptide FROM spectral_library)
GROUP BY 1 ORDER BY 1
