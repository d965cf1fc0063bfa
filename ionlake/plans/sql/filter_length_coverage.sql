-- Rows up to the least length covering 95% of distinct peptides of length >= 7.
WITH d AS (SELECT DISTINCT StrippedPeptide, length(StrippedPeptide) AS len FROM spectral_library
           WHERE length(StrippedPeptide) >= 7),
     h AS (SELECT len, count(*) AS n FROM d GROUP BY len),
     c AS (SELECT len, sum(n) OVER (ORDER BY len) AS cum, sum(n) OVER () AS total FROM h),
     cut AS (SELECT min(len)::INTEGER AS max_len FROM c WHERE cum >= 0.95 * total)
SELECT l.*, cut.max_len FROM spectral_library l, cut
WHERE length(l.StrippedPeptide) BETWEEN 7 AND cut.max_len
