-- Quantification columns at protein-group score above 0.9.
SELECT r_file_name, eg_precursor_id, pg_protein_groups, pg_cscore, pg_qvalue, eg_total_quantity
FROM search_report WHERE pg_cscore > 0.9
