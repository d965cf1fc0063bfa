-- Packed precursor id and the main library columns.
SELECT row_no, ModifiedPeptide || '.' || PrecursorCharge::VARCHAR AS Precursor,
       PrecursorCharge, ModifiedPeptide, StrippedPeptide, iRT, LabeledPeptide, PrecursorMz, FragmentLossType,
       FragmentNumber, FragmentType, FragmentCharge, FragmentMz, RelativeIntensity, ProteinGroups
FROM spectral_library
