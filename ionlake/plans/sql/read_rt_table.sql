-- RT rows, last duplicate per file and sequence, digit notation decoded.
SELECT file_name, seq,
       '_' || replace(replace(replace(replace(replace(seq, 'C', 'C[Carbamidomethyl (C)]'), '1', 'M[Oxidation (M)]'),
                 '2', 'S[Phospho (STY)]'), '3', 'T[Phospho (STY)]'), '4', 'Y[Phospho (STY)]') || '_' AS ModifiedPeptide,
       observed, predicted
FROM rt_predictions
QUALIFY row_number() OVER (PARTITION BY file_name, seq ORDER BY row_no DESC) = 1
