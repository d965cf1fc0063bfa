-- Distinct precursors with their first row and first-seen rank.
SELECT ModifiedPeptide, PrecursorCharge, first_row_no,
       row_number() OVER (ORDER BY first_row_no) AS first_rank
FROM (SELECT ModifiedPeptide, PrecursorCharge, min(row_no) AS first_row_no
      FROM spectral_library GROUP BY 1, 2)
