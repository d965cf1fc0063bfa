-- The library without its helper row number.
SELECT * EXCLUDE (row_no) FROM spectral_library
