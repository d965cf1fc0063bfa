-- Each spectrum scaled so its top intensity is 1.
SELECT l.* REPLACE (CASE WHEN m.top <> 0 THEN l.RelativeIntensity * 1.0 / m.top END AS RelativeIntensity)
FROM spectral_library l
JOIN (SELECT ModifiedPeptide, PrecursorCharge, max(RelativeIntensity) AS top FROM spectral_library GROUP BY 1, 2) m
  USING (ModifiedPeptide, PrecursorCharge)
