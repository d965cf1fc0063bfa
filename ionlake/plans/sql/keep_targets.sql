-- Rows whose protein group holds a target accession.
WITH t AS (SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS accession FROM target_lines
           WHERE line_no <> (SELECT min(line_no) FROM target_lines)),
     hits AS (SELECT DISTINCT g FROM (SELECT ProteinGroups AS g, unnest(string_split(ProteinGroups, ';')) AS a
                                     FROM spectral_library WHERE ProteinGroups IS NOT NULL) e
              WHERE a IN (SELECT accession FROM t WHERE accession <> ''))
SELECT * FROM spectral_library WHERE ProteinGroups IN (SELECT g FROM hits)
