-- Measured (last duplicate) and predicted intensity of fragments present on both sides.
WITH pl AS (SELECT *, trim(line) AS t FROM prediction_lines),
     ps AS (SELECT *, last_value(CASE WHEN t = 'BEGIN IONS' THEN line_no WHEN t = 'END IONS' THEN -line_no - 1 END IGNORE NULLS)
                        OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block
            FROM pl),
     pin AS (SELECT * FROM ps WHERE block >= 0 AND block <> line_no),
     ptitle AS (SELECT file_name, block, arg_max(trim(substr(line, 7)), line_no) AS title
                FROM pin WHERE line LIKE 'TITLE=%' GROUP BY file_name, block),
     pwin AS (SELECT * FROM ptitle QUALIFY row_number() OVER (PARTITION BY title ORDER BY block DESC, file_name DESC) = 1),
     ppk AS (SELECT w.title, string_split_regex(p.t, '\s+') AS f
             FROM pin p JOIN pwin w USING (file_name, block) WHERE regexp_matches(p.line, '^\s*[0-9]')),
     pparsed AS (SELECT split_part(title, '|', 1) AS peptide, split_part(title, '|', 2) AS modinfo,
                        TRY_CAST(split_part(title, '|', 3) AS INTEGER) AS PrecursorCharge,
                        f[3] AS name, TRY_CAST(f[2] AS DOUBLE) AS RelativeIntensity FROM ppk),
     psites AS (SELECT *, list_transform(list_filter(string_split(modinfo, ';'), lambda e: trim(e) <> ''),
                          lambda e: {'site': TRY_CAST(regexp_extract(e, '^\s*(-?\d+)\s*,', 1) AS INTEGER),
                                     'mod': regexp_extract(e, '^\s*-?\d+\s*,(.*)$', 1)}) AS sites FROM pparsed),
     predicted AS (
       SELECT '_' || array_to_string(list_transform(range(0, length(peptide) + 1),
                lambda i: CASE WHEN i = 0 THEN '' ELSE substr(peptide, i, 1) END ||
                          array_to_string(list_transform(list_filter(sites, lambda s: s.site = i),
                            lambda s: CASE WHEN regexp_extract(s.mod, '^(.*)\[([^\[\]]*)\]$', 1) = 'Phospho' THEN '[Phospho (STY)]'
                                           WHEN s.mod = 'Acetyl[ProteinN-term]' THEN '[Acetyl (Protein N-term)]'
                                           WHEN regexp_extract(s.mod, '^(.*)\[([^\[\]]*)\]$', 1) <> ''
                                             THEN '[' || regexp_extract(s.mod, '^(.*)\[([^\[\]]*)\]$', 1) || ' ('
                                                  || regexp_extract(s.mod, '^(.*)\[([^\[\]]*)\]$', 2) || ')]'
                                           ELSE '[' || s.mod || ']' END), '')), '') || '_' AS ModifiedPeptide,
              peptide AS StrippedPeptide, modinfo, PrecursorCharge,
              regexp_extract(name, '^([a-z])(\d+)(?:-([^+]+))?\+(\d+)$', 1) AS FragmentType,
              TRY_CAST(regexp_extract(name, '^([a-z])(\d+)(?:-([^+]+))?\+(\d+)$', 2) AS INTEGER) AS FragmentNumber,
              TRY_CAST(regexp_extract(name, '^([a-z])(\d+)(?:-([^+]+))?\+(\d+)$', 4) AS INTEGER) AS FragmentCharge,
              coalesce(nullif(regexp_extract(name, '^([a-z])(\d+)(?:-([^+]+))?\+(\d+)$', 3), ''), 'noloss') AS FragmentLossType,
              RelativeIntensity
       FROM psites),
     meas AS (SELECT ModifiedPeptide, PrecursorCharge, FragmentType, FragmentNumber, FragmentCharge, FragmentLossType,
                     RelativeIntensity AS measured
              FROM spectral_library
              QUALIFY row_number() OVER (PARTITION BY ModifiedPeptide, PrecursorCharge, FragmentType, FragmentNumber,
                                                      FragmentCharge, FragmentLossType ORDER BY row_no DESC) = 1),
     pred AS (SELECT ModifiedPeptide, PrecursorCharge, FragmentType, FragmentNumber, FragmentCharge, FragmentLossType,
                     max(RelativeIntensity) AS predicted
              FROM predicted GROUP BY ALL),
     pairs AS (SELECT * FROM meas JOIN pred USING (ModifiedPeptide, PrecursorCharge, FragmentType, FragmentNumber,
                                                   FragmentCharge, FragmentLossType))
SELECT ModifiedPeptide, PrecursorCharge, FragmentType, FragmentNumber, FragmentCharge, FragmentLossType, measured, predicted FROM pairs
