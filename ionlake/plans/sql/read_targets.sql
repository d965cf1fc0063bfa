-- Distinct trimmed target accessions without the header line.
SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS accession
FROM target_lines
WHERE line_no <> (SELECT min(line_no) FROM target_lines)
  AND length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
