-- Per precursor over confident rows: distinct runs and median quantity.
SELECT eg_precursor_id, count(DISTINCT r_file_name) AS n_runs, median(eg_total_quantity) AS median_quantity
FROM search_report WHERE pg_cscore > 0.9 GROUP BY 1
