-- One row per labeled fragment entry of the eight packed ion columns.
WITH cells AS (
  SELECT spec, file_name, peptide, modinfo,
         coalesce(charge, TRY_CAST(string_split(spec, '.')[-3] AS INTEGER)) AS charge, loss, cell
  FROM labeled_spectra,
       LATERAL (VALUES ('noloss', b), ('NH3', b_NH3), ('H2O', b_H2O), ('ModLoss', b_ModLoss),
                       ('noloss', y), ('NH3', y_NH3), ('H2O', y_H2O), ('ModLoss', y_ModLoss)) v(loss, cell)),
     entries AS (SELECT *, trim(unnest(string_split(cell, ';'))) AS entry FROM cells)
SELECT spec, file_name, peptide, modinfo, charge,
       regexp_extract(split_part(entry, ',', 1), '^([a-z])', 1) AS FragmentType,
       TRY_CAST(regexp_extract(split_part(entry, ',', 1), '^[a-z](\d+)', 1) AS INTEGER) AS FragmentNumber,
       TRY_CAST(regexp_extract(split_part(entry, ',', 1), '\+(\d+)$', 1) AS INTEGER) AS FragmentCharge,
       loss AS FragmentLossType,
       TRY_CAST(split_part(entry, ',', -1) AS DOUBLE) AS intensity
FROM entries WHERE entry <> ''
