-- Each report row with the median quantity of its precursor.
SELECT eg_precursor_id, r_file_name, eg_total_quantity,
       median(eg_total_quantity) OVER (PARTITION BY eg_precursor_id) AS eg_total_quantity_norm
FROM search_report
