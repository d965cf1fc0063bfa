-- All peaks of all measured MGF blocks with run and scan.
WITH l AS (SELECT *, trim(line) AS t FROM peak_lines),
     s AS (SELECT *, last_value(CASE WHEN t = 'BEGIN IONS' THEN line_no WHEN t = 'END IONS' THEN -line_no - 1 END IGNORE NULLS)
                       OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block
           FROM l),
     i AS (SELECT * FROM s WHERE block >= 0 AND block <> line_no),
     ti AS (SELECT file_name, block, arg_max(trim(substr(line, 7)), line_no) AS title
            FROM i WHERE line LIKE 'TITLE=%' GROUP BY file_name, block)
SELECT CASE WHEN contains(i.file_name, '_') THEN regexp_extract(i.file_name, '^(.*)_[^_]*$', 1)
            ELSE regexp_extract(i.file_name, '^(.*)\.[^.]*$', 1) END AS raw_name,
       TRY_CAST(string_split(ti.title, '.')[-4] AS INTEGER) AS scan,
       TRY_CAST(string_split_regex(i.t, '\s+')[1] AS DOUBLE) AS mz,
       TRY_CAST(string_split_regex(i.t, '\s+')[2] AS DOUBLE) AS intensity
FROM i LEFT JOIN ti USING (file_name, block)
WHERE regexp_matches(i.line, '^\s*[0-9]')
