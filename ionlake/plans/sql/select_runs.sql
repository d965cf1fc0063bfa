-- Rows whose reference run matches each pattern, tagged with the pattern.
SELECT p.pattern, l.row_no, l.ReferenceRun
FROM spectral_library l, (VALUES ('hela'), ('lumos|fusion')) p(pattern)
WHERE regexp_matches(l.ReferenceRun, p.pattern)
