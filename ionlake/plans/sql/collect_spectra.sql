-- Each precursor's fragments as a map from name to intensity; the last duplicate wins.
WITH last AS (SELECT * FROM spectral_library
              QUALIFY row_number() OVER (PARTITION BY ModifiedPeptide, PrecursorCharge, FragmentType, FragmentNumber,
                                                      FragmentCharge, FragmentLossType ORDER BY row_no DESC) = 1)
SELECT ModifiedPeptide, PrecursorCharge,
       map_from_entries(list({'k': FragmentType || FragmentNumber::VARCHAR || '+' || FragmentCharge::VARCHAR || '-'
                                    || FragmentLossType, 'v': RelativeIntensity})) AS spectrum,
       count(*)::INTEGER AS n_fragments
FROM last GROUP BY 1, 2
