"""ionlake: spectral-library work for DIA proteomics as Spark DataFrame jobs.

Every job is a function from DataFrames (or table paths) to a DataFrame, so jobs compose with
``DataFrame.transform`` and stay lazy until a sink or an action runs them.

Packages:

* ``sources``   readers: libraries, FASTA, MGF peak and prediction files, RT tables, catalogs.
* ``functions`` column expressions: masses, modification notations, exact global ordering.
* ``operators`` table-level jobs: library filters and profiles, peptide space, ion ladders,
  similarity and RT metrics, model features, MLlib models.
* ``sinks``     formatting and writing of libraries, requests, spectra and results.
* ``plans``     end-to-end jobs and the named queries over a folder of tables.
* ``streaming`` incremental, restartable library ingestion.
"""

__version__ = "0.1.0"
