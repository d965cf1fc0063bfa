-- Digit-notation sequence and the iRT of the first library row among the peptides mapping to it.
WITH d AS (SELECT row_no, iRT,
             regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
                 regexp_replace(ModifiedPeptide, '^_|_$', '', 'g'),
                 'C\[Carbamidomethyl(?: \(C\))?\]', 'C', 'g'), 'M\[Oxidation(?: \(M\))?\]', '1', 'g'),
                 'S\[Phospho \(STY\)\]', '2', 'g'), 'T\[Phospho \(STY\)\]', '3', 'g'), 'Y\[Phospho \(STY\)\]', '4', 'g') AS sequence
           FROM spectral_library)
SELECT sequence, iRT AS RT FROM d WHERE NOT contains(sequence, '[')
QUALIFY row_number() OVER (PARTITION BY sequence ORDER BY row_no) = 1
