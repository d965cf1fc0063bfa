-- The library as read, NaN as NULL.
SELECT row_no, PrecursorCharge, ModifiedPeptide, StrippedPeptide,
       CASE WHEN isnan(iRT) THEN NULL ELSE iRT END AS iRT, LabeledPeptide,
       CASE WHEN isnan(PrecursorMz) THEN NULL ELSE PrecursorMz END AS PrecursorMz, FragmentLossType,
       FragmentNumber, FragmentType, FragmentCharge,
       CASE WHEN isnan(FragmentMz) THEN NULL ELSE FragmentMz END AS FragmentMz,
       CASE WHEN isnan(RelativeIntensity) THEN NULL ELSE RelativeIntensity END AS RelativeIntensity,
       ProteinGroups, ReferenceRun,
       CASE WHEN isnan(ReferenceRunMS1Response) THEN NULL ELSE ReferenceRunMS1Response END AS ReferenceRunMS1Response
FROM spectral_library
