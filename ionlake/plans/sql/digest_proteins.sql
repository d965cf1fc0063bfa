-- Tryptic peptides (0-2 missed cleavages, length 7-33) of every protein.
WITH fl AS (SELECT *, line LIKE '>%' AS hdr FROM fasta_lines),
     fr AS (SELECT *, last_value(CASE WHEN hdr THEN line_no END IGNORE NULLS)
                        OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rec
            FROM fl),
     fg AS (SELECT rec, max(line) FILTER (WHERE hdr) AS header,
                   regexp_replace(coalesce(string_agg(line, '' ORDER BY line_no) FILTER (WHERE NOT hdr), ''), '\s', '', 'g') AS sequence
            FROM fr WHERE rec IS NOT NULL GROUP BY file_name, rec),
     ft AS (SELECT rec, regexp_replace(substr(header, 2), '\s+$', '') AS title, sequence FROM fg WHERE length(sequence) > 0),
     proteins AS (SELECT accession, title, sequence FROM (
                    SELECT CASE WHEN contains(title, '|') THEN split_part(title, '|', 2)
                                ELSE regexp_extract(title, '^\s*(\S+)', 1) END AS accession, title, sequence, rec FROM ft)
                  QUALIFY row_number() OVER (PARTITION BY accession ORDER BY rec DESC) = 1),
     pcs AS (SELECT accession, regexp_extract_all(sequence, '[^KR]*[KR]|[^KR]+') AS pieces FROM proteins),
     idx AS (SELECT accession, pieces, unnest(range(1, len(pieces) + 1)) AS i FROM pcs),
     digest AS (SELECT accession, length(array_to_string(pieces[1:i - 1], ''))::INTEGER AS start, mc::INTEGER AS mc,
                       array_to_string(pieces[i:i + mc], '') AS peptide
                FROM idx, range(0, 3) m(mc)
                WHERE i + mc <= len(pieces) AND length(array_to_string(pieces[i:i + mc], '')) BETWEEN 7 AND 33)
SELECT accession, start, mc, peptide FROM digest
