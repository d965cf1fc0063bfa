-- Current, legacy and digit notation of each distinct modified peptide (NULL where a mark
-- cannot be expressed).
WITH m AS (SELECT DISTINCT ModifiedPeptide, regexp_replace(ModifiedPeptide, '^_|_$', '', 'g') AS c FROM spectral_library),
     r AS (SELECT *,
             regexp_replace(regexp_replace(regexp_replace(regexp_replace(c, 'C\[Carbamidomethyl(?: \(C\))?\]', 'C', 'g'),
                 'M\[Oxidation(?: \(M\))?\]', 'M', 'g'), '([STY])\[Phospho \(STY\)\]', '\1', 'g'),
                 '^\[Acetyl \(Protein N-term\)\]', '') AS rest_current,
             regexp_replace(regexp_replace(c, 'C\[Carbamidomethyl(?: \(C\))?\]', 'C', 'g'), 'M\[Oxidation(?: \(M\))?\]', 'M', 'g')
               AS rest_legacy,
             regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(c,
                 'C\[Carbamidomethyl(?: \(C\))?\]', 'C', 'g'), 'M\[Oxidation(?: \(M\))?\]', '1', 'g'),
                 'S\[Phospho \(STY\)\]', '2', 'g'), 'T\[Phospho \(STY\)\]', '3', 'g'), 'Y\[Phospho \(STY\)\]', '4', 'g') AS digit
           FROM m)
SELECT ModifiedPeptide,
       CASE WHEN NOT contains(rest_current, '[') THEN '_' || regexp_replace(regexp_replace(c, 'C\[Carbamidomethyl\]',
            'C[Carbamidomethyl (C)]', 'g'), 'M\[Oxidation\]', 'M[Oxidation (M)]', 'g') || '_' END AS current,
       CASE WHEN NOT contains(rest_legacy, '[') THEN '_' || regexp_replace(regexp_replace(c, 'C\[Carbamidomethyl \(C\)\]',
            'C[Carbamidomethyl]', 'g'), 'M\[Oxidation \(M\)\]', 'M[Oxidation]', 'g') || '_' END AS legacy,
       CASE WHEN NOT contains(digit, '[') THEN digit END AS digit
FROM r
